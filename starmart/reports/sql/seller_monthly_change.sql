-- uses: sold_items, report_months
WITH grid AS (
    SELECT seller_id, unnest((SELECT list(month) FROM report_months)) AS month
    FROM (SELECT DISTINCT seller_id FROM sold_items JOIN report_months USING (month))
)
SELECT seller_id, month, coalesce(sum(price), 0)::DECIMAL(20, 2) AS sales,
       lag(sales) OVER (PARTITION BY seller_id ORDER BY month) AS previous_sales,
       (round(1000000 * (sales - previous_sales) / nullif(100 * previous_sales, 0)) / 100)
           ::DECIMAL(20, 2) AS percent_change
FROM grid LEFT JOIN sold_items USING (seller_id, month)
GROUP BY seller_id, month
