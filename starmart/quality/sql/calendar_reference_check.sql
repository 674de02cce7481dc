-- uses: item_facts, payment_facts
WITH roles AS (
    SELECT 'fact_order_items' AS fact_name,
           unnest(['purchase', 'approved', 'shipped', 'delivered', 'estimated_delivery'])
               || '_date_key' AS column_name
    UNION ALL SELECT 'fact_payments', 'purchase_date_key'
), used AS (
    SELECT 'fact_order_items' AS fact_name, column_name, date_key
    FROM item_facts UNPIVOT INCLUDE NULLS (date_key FOR column_name IN (COLUMNS('_date_key$')))
    UNION ALL SELECT 'fact_payments', 'purchase_date_key', purchase_date_key FROM payment_facts
)
SELECT fact_name, column_name, count(used.fact_name) - count(date_key) AS null_rows,
       count(*) FILTER (WHERE date_key NOT BETWEEN 20160101 AND 20191231) AS outside_rows,
       min(date_key) AS min_key, max(date_key) AS max_key, outside_rows = 0 AS passed
FROM roles LEFT JOIN used USING (fact_name, column_name)
GROUP BY fact_name, column_name
