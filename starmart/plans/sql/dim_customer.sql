-- uses: placed_orders
SELECT rank() OVER (ORDER BY customer_unique_id) AS customer_key, customer_unique_id,
       first(customer_city ORDER BY purchased_at DESC, customer_id) AS customer_city,
       first(customer_state ORDER BY purchased_at DESC, customer_id) AS customer_state
FROM placed_orders
GROUP BY customer_unique_id
