-- uses: sold_items
SELECT year(purchased)::INT AS year, category, sum(price)::DECIMAL(20, 2) AS sales,
       (dense_rank() OVER (PARTITION BY year ORDER BY sales DESC))::INT AS position
FROM sold_items
WHERE in_calendar AND price IS NOT NULL
GROUP BY year, category
QUALIFY position <= 5
ORDER BY year, position, category
