SELECT *, total_rows = distinct_keys AS is_unique FROM (
    SELECT 'raw_orders' AS table_name, count(*) AS total_rows,
           count(DISTINCT order_id) AS distinct_keys
    FROM raw_orders
    UNION ALL SELECT 'raw_order_items', count(*), count(DISTINCT [order_id, order_item_id])
    FROM raw_order_items
    UNION ALL SELECT 'raw_order_payments', count(*), count(DISTINCT [order_id, payment_sequential])
    FROM raw_order_payments
)
