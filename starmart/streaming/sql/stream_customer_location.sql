-- uses: staged_orders, known_persons
SELECT customer_unique_id, customer_id, customer_city, customer_state,
       purchased_at AS last_purchase_at
FROM staged_orders JOIN known_persons USING (customer_id)
QUALIFY row_number()
    OVER (PARTITION BY customer_unique_id ORDER BY purchased_at DESC, customer_id) = 1
