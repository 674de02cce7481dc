SELECT rank() OVER (ORDER BY seller_id) AS seller_key, * EXCLUDE (_source_file) FROM raw_sellers
