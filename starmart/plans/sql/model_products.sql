-- The product model, without keys.
-- uses: category_overrides, readable_numbers
SELECT product_id, ifnull(p.product_category_name, 'unknown') AS category,
       coalesce(product_category_name_english, override, 'unknown') AS english,
       round(grams.value)::INT AS weight_g
FROM raw_products p
LEFT JOIN raw_category_translation t ON t.product_category_name = p.product_category_name
LEFT JOIN category_overrides o ON o.category = p.product_category_name
LEFT JOIN readable_numbers grams ON grams.text = product_weight_g
