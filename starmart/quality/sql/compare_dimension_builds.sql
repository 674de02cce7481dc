-- uses: dim_customer, dim_product, model_customers, model_products
WITH main(table_name, business_id, attribute_1, attribute_2, weight_g) AS (
    SELECT 'dim_product', * EXCLUDE (product_key) FROM dim_product
    UNION ALL SELECT 'dim_customer', * EXCLUDE (customer_key), NULL FROM dim_customer
), model AS (
    SELECT 'dim_product', * FROM model_products
    UNION ALL SELECT 'dim_customer', *, NULL FROM model_customers
)
SELECT table_name, side, business_id, attribute_1, attribute_2, weight_g FROM (
    SELECT 'main_only' AS side, * FROM (FROM main EXCEPT FROM model)
    UNION ALL SELECT 'model_only', * FROM (FROM model EXCEPT FROM main)
)
