-- uses: raw_order_reviews
SELECT * RENAME (_source_file AS source_file) FROM raw_order_reviews
