-- The models and their tests again, with the landed exports in the place of the staging tables.
-- uses: raw_orders, raw_order_items, raw_order_payments, raw_order_reviews, raw_customers
-- uses: raw_products, raw_sellers, raw_category_translation, model_tables_build, model_test_suite
WITH tested AS (
    SELECT model, (count(*) FILTER (WHERE NOT passed))::INT AS failing
    FROM model_test_suite GROUP BY 1
), blocked AS (
    SELECT 'fact_order_items' AS model FROM tested
    WHERE failing > 0 AND model IN ('dim_customer', 'dim_product', 'dim_seller')
    UNION SELECT 'fact_payments' FROM tested WHERE failing > 0 AND model = 'dim_customer'
)
SELECT model, if(failing > 0, 'failed', 'passed') AS status, row_count, failing AS failed_tests
FROM model_tables_build JOIN tested USING (model) ANTI JOIN blocked USING (model)
UNION ALL SELECT model, 'skipped', NULL, NULL FROM blocked
