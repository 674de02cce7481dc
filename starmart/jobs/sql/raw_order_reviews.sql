-- The landed exports of order reviews, under the name of their staging table.
-- uses: csv_records
SELECT cells['review_id'] AS review_id,
       cells['order_id'] AS order_id,
       cells['review_score'] AS review_score,
       cells['review_created_at'] AS review_created_at,
       cells['review_comment'] AS review_comment,
       file_path AS _source_file
FROM csv_records
WHERE table_name = 'shop_order_reviews'
