-- The gate again, with the landed exports in the place of the staging tables.
-- uses: raw_orders, raw_order_items, raw_order_payments, raw_order_reviews
-- uses: raw_customers, raw_products, raw_sellers, warehouse_validation_gate
SELECT * FROM warehouse_validation_gate
