-- The item facts as they stood before the exports of 2018-01.
-- uses: staged_items, earlier_orders
SELECT o.*, order_item_id, product_id, seller_id, price, freight_value
FROM (
    SELECT * FROM staged_items
    WHERE _source_file < 'order_items_2018-01' AND has_key
    QUALIFY standing = min(standing) OVER (PARTITION BY order_id, order_item_id)
) JOIN earlier_orders o USING (order_id)
WHERE product_id IN (SELECT product_id FROM raw_products)
  AND seller_id IN (SELECT seller_id FROM raw_sellers)
