-- The customer model, without keys.
-- uses: staged_orders
SELECT customer_unique_id,
       first(customer_city ORDER BY purchased_at DESC NULLS FIRST, customer_id) AS customer_city,
       first(customer_state ORDER BY purchased_at DESC NULLS FIRST, customer_id) AS customer_state
FROM staged_orders JOIN raw_customers USING (customer_id)
GROUP BY customer_unique_id
