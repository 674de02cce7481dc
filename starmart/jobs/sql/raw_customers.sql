-- The landed exports of customers, under the name of their staging table.
-- uses: csv_records
SELECT cells['customer_id'] AS customer_id,
       cells['customer_unique_id'] AS customer_unique_id,
       cells['customer_city'] AS customer_city,
       cells['customer_state'] AS customer_state,
       file_path AS _source_file
FROM csv_records
WHERE table_name = 'shop_customers'
