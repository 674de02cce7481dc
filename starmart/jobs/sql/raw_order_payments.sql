-- The landed exports of order payments, under the name of their staging table.
-- uses: csv_records
SELECT cells['order_id'] AS order_id,
       cells['payment_sequential'] AS payment_sequential,
       cells['payment_type'] AS payment_type,
       cells['payment_installments'] AS payment_installments,
       cells['payment_value'] AS payment_value,
       file_path AS _source_file
FROM csv_records
WHERE table_name = 'shop_order_payments'
