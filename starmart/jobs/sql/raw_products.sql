-- The landed exports of products, under the name of their staging table.
-- uses: csv_records
SELECT cells['product_id'] AS product_id,
       cells['product_category_name'] AS product_category_name,
       cells['product_weight_g'] AS product_weight_g,
       file_path AS _source_file
FROM csv_records
WHERE table_name = 'shop_products'
