-- uses: dim_customer, earlier_customers
SELECT stored.customer_key, later.* EXCLUDE (customer_key),
       if([stored.customer_city, stored.customer_state]
          IS DISTINCT FROM [later.customer_city, later.customer_state], 'updated', 'unchanged')
              AS action
FROM earlier_customers stored JOIN dim_customer later USING (customer_unique_id)
UNION ALL
SELECT *, 'unchanged' FROM earlier_customers ANTI JOIN dim_customer USING (customer_unique_id)
UNION ALL
SELECT (SELECT count(*) FROM earlier_customers) + rank() OVER (ORDER BY customer_unique_id),
       * EXCLUDE (customer_key), 'inserted'
FROM dim_customer ANTI JOIN earlier_customers USING (customer_unique_id)
