-- The item facts, by business ids and dates.
-- uses: staged_items, placed_orders
SELECT o.*, order_item_id, product_id, seller_id, price, freight_value
FROM staged_items JOIN placed_orders o USING (order_id)
WHERE is_current
  AND product_id IN (SELECT product_id FROM raw_products)
  AND seller_id IN (SELECT seller_id FROM raw_sellers)
