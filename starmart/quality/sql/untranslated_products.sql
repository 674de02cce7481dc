-- uses: dim_product
SELECT product_id, p.product_category_name
FROM raw_products p JOIN dim_product USING (product_id)
WHERE p.product_category_name NOT IN ('', 'unknown') AND product_category_name_english = 'unknown'
