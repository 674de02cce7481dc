-- uses: calendar_days, dim_customer, dim_product, dim_seller, item_facts, payment_facts
SELECT 'dim_date' AS table_name, count(*) AS row_count,
       strftime(max(full_date), '%Y%m%d')::BIGINT AS max_key, NULL::DECIMAL(20, 2) AS measure_total
FROM calendar_days
UNION ALL SELECT 'dim_customer', count(*), max(customer_key), NULL FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), max(product_key), NULL FROM dim_product
UNION ALL SELECT 'dim_seller', count(*), max(seller_key), NULL FROM dim_seller
UNION ALL SELECT 'fact_order_items', count(*), NULL, coalesce(sum(price), 0)::DECIMAL(20, 2)
FROM item_facts
UNION ALL SELECT 'fact_payments', count(*), NULL, coalesce(sum(payment_value), 0)::DECIMAL(20, 2)
FROM payment_facts
