-- uses: sold_items
SELECT seller_id, year(purchased)::INT AS year, product_id, count(*) AS item_count,
       sum(price)::DECIMAL(20, 2) AS sales,
       (dense_rank() OVER (PARTITION BY seller_id, year ORDER BY sales DESC))::INT AS position
FROM sold_items
WHERE in_calendar AND price IS NOT NULL
GROUP BY seller_id, year, product_id
QUALIFY position <= 5
