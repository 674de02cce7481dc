-- The landed exports of order items, under the name of their staging table.
-- uses: csv_records
SELECT cells['order_id'] AS order_id,
       cells['order_item_id'] AS order_item_id,
       cells['product_id'] AS product_id,
       cells['seller_id'] AS seller_id,
       cells['price'] AS price,
       cells['freight_value'] AS freight_value,
       file_path AS _source_file
FROM csv_records
WHERE table_name = 'shop_order_items'
