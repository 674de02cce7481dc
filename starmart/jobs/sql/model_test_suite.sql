-- Tests of generated keys, filled-in names and joined keys cannot fail; the others are counted.
-- uses: model_customers, model_products, model_items, model_payments
WITH ids(model, column_name, id) AS (
    SELECT 'dim_customer', 'customer_unique_id', customer_unique_id FROM model_customers
    UNION ALL SELECT 'dim_product', 'product_id', product_id FROM model_products
    UNION ALL SELECT 'dim_seller', 'seller_id', seller_id FROM raw_sellers
), lines(model, order_id, sequence, purchased, delivered) AS (
    SELECT 'fact_order_items', order_id, order_item_id, purchase_date_key, delivered_date_key
    FROM model_items
    UNION ALL SELECT 'fact_payments', order_id, payment_sequential, purchase_date_key, NULL
    FROM model_payments
), findings(model, column_name, test) AS (
    SELECT model, column_name, 'not_null' FROM ids WHERE id IS NULL
    UNION ALL SELECT model, column_name, 'unique' FROM ids
    GROUP BY model, column_name, id HAVING count(id) > 1
    UNION ALL SELECT 'dim_product', '*', 'translated' FROM model_products
    WHERE english = 'unknown' AND category <> english
    UNION ALL SELECT model, '*', 'grain'
    FROM lines GROUP BY model, order_id, sequence HAVING count(*) > 1
    UNION ALL SELECT model, 'purchase_date_key', 'not_null' FROM lines WHERE purchased IS NULL
    UNION ALL SELECT model, 'purchase_date_key', 'relationships' FROM lines
    WHERE purchased NOT BETWEEN 20160101 AND 20191231
    UNION ALL SELECT model, 'delivered_date_key', 'relationships' FROM lines
    WHERE delivered NOT BETWEEN 20160101 AND 20191231
), suites(model, column_names, tests) AS (VALUES
    ('dim_date', ['date_key', 'full_date'], ['unique', 'not_null']),
    ('dim_customer', ['customer_key', 'customer_unique_id'], ['unique', 'not_null']),
    ('dim_product', ['product_key', 'product_id'], ['unique', 'not_null']),
    ('dim_product', ['product_category_name', 'product_category_name_english'], ['not_null']),
    ('dim_product', ['*'], ['translated']),
    ('dim_seller', ['seller_key', 'seller_id'], ['unique', 'not_null']),
    ('fact_order_items', ['*'], ['grain']),
    ('fact_order_items', ['order_id'], ['not_null']),
    ('fact_order_items', ['customer_key', 'product_key', 'seller_key', 'purchase_date_key'],
     ['not_null', 'relationships']),
    ('fact_order_items', ['delivered_date_key'], ['relationships']),
    ('fact_payments', ['*'], ['grain']),
    ('fact_payments', ['order_id'], ['not_null']),
    ('fact_payments', ['customer_key', 'purchase_date_key'], ['not_null', 'relationships'])
), declared AS (
    SELECT model, column_name, unnest(tests) AS test
    FROM (SELECT model, unnest(column_names) AS column_name, tests FROM suites)
)
SELECT model, column_name, test, count(findings.test) AS failures, failures = 0 AS passed
FROM declared LEFT JOIN findings USING (model, column_name, test)
GROUP BY model, column_name, test
