-- uses: calendar_days, model_customers, model_products, model_items, model_payments
SELECT 'dim_date' AS model, count(*) AS row_count, NULL::DECIMAL(20, 2) AS measure_total
FROM calendar_days
UNION ALL SELECT 'dim_customer', count(*), NULL FROM model_customers
UNION ALL SELECT 'dim_product', count(*), NULL FROM model_products
UNION ALL SELECT 'dim_seller', count(*), NULL FROM raw_sellers
UNION ALL SELECT 'fact_order_items', count(*), coalesce(sum(price), 0)::DECIMAL(20, 2)
FROM model_items
UNION ALL SELECT 'fact_payments', count(*), coalesce(sum(payment_value), 0)::DECIMAL(20, 2)
FROM model_payments
