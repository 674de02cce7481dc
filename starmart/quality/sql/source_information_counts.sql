-- uses: multi_location_persons
SELECT (SELECT count(*) FROM multi_location_persons) AS multi_location_persons,
       count(*) - count(product_category_name) AS products_without_category,
       count(*) - count(product_weight_g) AS products_without_weight,
       (SELECT count(product_category_name)
        FROM raw_products ANTI JOIN raw_category_translation USING (product_category_name)
       ) AS products_without_translation,
       (SELECT count(*) FROM (
            SELECT 1 FROM raw_order_payments QUALIFY row_number() OVER (PARTITION BY order_id) = 2
       )) AS multi_payment_orders
FROM raw_products
