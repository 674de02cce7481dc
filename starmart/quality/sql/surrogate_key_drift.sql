-- uses: dim_customer, earlier_customers
SELECT customer_unique_id, earlier.customer_key AS old_key, later.customer_key AS new_key,
       CASE WHEN old_key = new_key THEN 'kept' WHEN old_key <> new_key THEN 'moved'
            WHEN old_key IS NULL THEN 'added' ELSE 'removed' END AS status
FROM earlier_customers earlier FULL JOIN dim_customer later USING (customer_unique_id)
