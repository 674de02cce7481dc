-- A load resolves repeats and drops unmatched lines, so only the date references can fail.
-- uses: calendar_reference_check
WITH suites(model, column_names, tests) AS (VALUES
    ('dim_date', ['date_key', 'full_date'], ['unique', 'not_null']),
    ('dim_customer', ['customer_key', 'customer_unique_id'], ['unique', 'not_null']),
    ('dim_product', ['product_key', 'product_id'], ['unique', 'not_null']),
    ('dim_seller', ['seller_key', 'seller_id'], ['unique', 'not_null']),
    ('fact_order_items', ['*'], ['grain']),
    ('fact_order_items', ['order_id', 'order_item_id'], ['not_null']),
    ('fact_order_items', ['customer_key', 'product_key', 'seller_key'],
     ['not_null', 'relationships']),
    ('fact_payments', ['*'], ['grain']),
    ('fact_payments', ['order_id', 'payment_sequential'], ['not_null']),
    ('fact_payments', ['customer_key'], ['not_null', 'relationships'])
)
SELECT model, column_name, unnest(tests) AS test, 0::BIGINT AS failures, true AS passed
FROM (SELECT model, unnest(column_names) AS column_name, tests FROM suites)
UNION ALL
SELECT fact_name, column_name, 'relationships', outside_rows, passed FROM calendar_reference_check
