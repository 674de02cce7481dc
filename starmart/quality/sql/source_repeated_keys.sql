SELECT table_name, order_id, sequence_text, count(*) AS row_count,
       count(DISTINCT cells[:-2]) AS version_count, count(DISTINCT cells[-1]) AS file_count
FROM (
    SELECT 'raw_orders' AS table_name, order_id, NULL::VARCHAR AS sequence_text,
           list_value(*COLUMNS(*)) AS cells
    FROM raw_orders
    UNION ALL SELECT 'raw_order_items', order_id, order_item_id, list_value(*COLUMNS(*))
    FROM raw_order_items
    UNION ALL SELECT 'raw_order_payments', order_id, payment_sequential, list_value(*COLUMNS(*))
    FROM raw_order_payments
)
GROUP BY table_name, order_id, sequence_text
HAVING row_count > 1
