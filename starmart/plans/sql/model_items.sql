-- The item fact model, without keys: every match gives a row.
-- uses: staged_items, staged_orders, model_products
SELECT order_id, order_item_id, COLUMNS('_date_key$'), order_status, price, freight_value
FROM staged_items
JOIN staged_orders USING (order_id)
JOIN raw_customers USING (customer_id)
JOIN model_products USING (product_id)
JOIN raw_sellers USING (seller_id)
WHERE customer_unique_id IS NOT NULL
