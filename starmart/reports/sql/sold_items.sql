-- The item facts that count as sales.
-- uses: item_facts, dim_product
SELECT f.*, date_trunc('month', purchased)::DATE AS month,
       product_category_name_english AS category,
       year(purchased) BETWEEN 2016 AND 2019 AS in_calendar
FROM item_facts f JOIN dim_product USING (product_id)
WHERE sold
