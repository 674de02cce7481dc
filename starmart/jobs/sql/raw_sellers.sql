-- The landed exports of sellers, under the name of their staging table.
-- uses: csv_records
SELECT cells['seller_id'] AS seller_id,
       cells['seller_city'] AS seller_city,
       cells['seller_state'] AS seller_state,
       file_path AS _source_file
FROM csv_records
WHERE table_name = 'shop_sellers'
