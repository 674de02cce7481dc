-- uses: sold_items, report_months
SELECT month, coalesce(sum(price), 0)::DECIMAL(20, 2) AS sales,
       lag(sales) OVER (ORDER BY month) AS previous_sales,
       (sales - previous_sales)::DECIMAL(20, 2) AS absolute_change,
       (round(1000000 * (sales - previous_sales) / nullif(100 * previous_sales, 0)) / 100)
           ::DECIMAL(20, 2) AS percent_change
FROM report_months LEFT JOIN sold_items USING (month)
GROUP BY month
ORDER BY month
