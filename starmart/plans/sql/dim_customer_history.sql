-- uses: placed_orders
WITH moments AS (
    SELECT * FROM placed_orders
    WHERE purchased_at IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY customer_unique_id, purchased_at ORDER BY customer_id) = 1
), moves AS (
    SELECT * FROM moments
    WINDOW life AS (PARTITION BY customer_unique_id ORDER BY purchased_at)
    QUALIFY row_number() OVER life = 1
         OR customer_city IS DISTINCT FROM lag(customer_city) OVER life
         OR customer_state IS DISTINCT FROM lag(customer_state) OVER life
)
SELECT customer_unique_id, (row_number() OVER life)::INT AS version, customer_city, customer_state,
       purchased_at AS valid_from, lead(purchased_at) OVER life AS valid_to,
       valid_to IS NULL AS is_current
FROM moves
WINDOW life AS (PARTITION BY customer_unique_id ORDER BY purchased_at)
