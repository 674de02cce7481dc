-- uses: sold_items
SELECT product_id, sales, row_number() OVER ranking AS position,
       (sum(sales) OVER ranking)::DECIMAL(20, 2) AS cumulative_sales,
       (round(1000000 * cumulative_sales / nullif(100 * sum(sales) OVER (), 0)) / 100)
           ::DECIMAL(20, 2) AS cumulative_percent
FROM (SELECT product_id, sum(price)::DECIMAL(20, 2) AS sales FROM sold_items GROUP BY product_id)
WHERE sales IS NOT NULL
WINDOW ranking AS (ORDER BY sales DESC, product_id)
