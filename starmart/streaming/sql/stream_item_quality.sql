-- uses: staged_items
SELECT _source_file AS source_file, count(*) AS row_count,
       count(*) FILTER (WHERE NOT has_key) AS bad_key_rows,
       count(*) FILTER (WHERE bad_price) AS bad_price_rows,
       count(*) FILTER (WHERE no_product) AS unknown_product_rows,
       count(*) FILTER (WHERE no_seller) AS unknown_seller_rows,
       count(*) FILTER (WHERE NOT has_key OR bad_price OR no_product OR no_seller) AS faulty_rows
FROM (
    SELECT *, price IS NULL AND regexp_matches(price_text, '[^ ]') AS bad_price,
           (product_id IN (SELECT product_id FROM raw_products)) IS NOT TRUE AS no_product,
           (seller_id IN (SELECT seller_id FROM raw_sellers)) IS NOT TRUE AS no_seller
    FROM staged_items
)
GROUP BY _source_file
