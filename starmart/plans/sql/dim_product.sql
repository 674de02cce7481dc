-- uses: category_overrides, readable_numbers
SELECT rank() OVER (ORDER BY product_id) AS product_key, product_id,
       if(p.product_category_name <> '', p.product_category_name, 'unknown')
           AS product_category_name,
       coalesce(
           (SELECT max(t.product_category_name_english) FROM raw_category_translation t
            WHERE t.product_category_name = p.product_category_name
              AND t.product_category_name_english <> ''),
           override, 'unknown'
       ) AS product_category_name_english,
       round(grams.value)::INT AS product_weight_g
FROM raw_products p
LEFT JOIN category_overrides ON category = p.product_category_name
LEFT JOIN readable_numbers grams ON grams.text = p.product_weight_g
