-- uses: staged_items, staged_payments, placed_orders
SELECT * FROM (
    SELECT table_name, order_id, sequence_text, _source_file AS source_file, CASE
        WHEN NOT has_key THEN 'bad_key'
        WHEN NOT is_current THEN 'superseded'
        WHEN (order_id IN (SELECT order_id FROM raw_orders)) IS NOT TRUE THEN 'no_order'
        WHEN order_id NOT IN (SELECT order_id FROM placed_orders) THEN 'no_person'
        WHEN table_name = 'raw_order_payments' THEN NULL
        WHEN (product_id IN (SELECT product_id FROM raw_products)) IS NOT TRUE THEN 'no_product'
        WHEN (seller_id IN (SELECT seller_id FROM raw_sellers)) IS NOT TRUE THEN 'no_seller'
    END AS reason
    FROM (
        SELECT 'raw_order_items' AS table_name, * FROM staged_items
        UNION ALL BY NAME SELECT 'raw_order_payments' AS table_name, * FROM staged_payments
    )
)
WHERE reason IS NOT NULL
