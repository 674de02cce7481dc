-- The placed orders as they stood before the exports of 2018-01.
-- uses: staged_orders, known_persons
SELECT * EXCLUDE (_source_file, standing, is_current)
FROM (
    SELECT * FROM staged_orders
    WHERE _source_file < 'orders_2018-01' AND order_id IS NOT NULL
    QUALIFY standing = min(standing) OVER (PARTITION BY order_id)
) JOIN known_persons USING (customer_id)
