-- The landed exports of category translation, under the name of their staging table.
-- uses: csv_records
SELECT cells['product_category_name'] AS product_category_name,
       cells['product_category_name_english'] AS product_category_name_english,
       file_path AS _source_file
FROM csv_records
WHERE table_name = 'shop_category_translation'
