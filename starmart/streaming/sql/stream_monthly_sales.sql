-- uses: sold_items, report_months
SELECT month, count(*) AS item_count, coalesce(sum(price), 0)::DECIMAL(20, 2) AS sales
FROM sold_items JOIN report_months USING (month)
GROUP BY month
