-- uses: staged_cells, readable_times, readable_numbers
WITH typed AS (
    SELECT *, staged AND NOT coalesce(regexp_matches(text, '[^ ]'), false) AS blank, CASE
        WHEN table_name = 'raw_orders' AND regexp_matches(column_name, '_(timestamp|at|date)$')
            THEN 'time'
        WHEN column_name IN ('order_item_id', 'payment_sequential', 'payment_installments')
            THEN 'integer'
        WHEN column_name IN ('price', 'freight_value', 'payment_value') THEN 'money'
        WHEN column_name = 'product_weight_g' THEN 'number'
    END AS form
    FROM staged_cells
), readings AS (
    SELECT typed.*,
           CASE form WHEN 'time' THEN t.value IS NOT NULL WHEN 'integer' THEN whole IS NOT NULL
                     WHEN 'money' THEN money IS NOT NULL ELSE n.value IS NOT NULL END AS readable,
           CASE form WHEN 'money' THEN money <> n.value
                     WHEN 'number' THEN round(n.value) <> n.value END AS rounded
    FROM typed LEFT JOIN readable_times t USING (text) LEFT JOIN readable_numbers n USING (text)
    WHERE form IS NOT NULL
)
SELECT table_name, column_name, count(*) FILTER (WHERE blank) AS blank_count,
       count(*) FILTER (WHERE readable) AS readable_count,
       count(*) FILTER (WHERE staged) - blank_count - readable_count AS unreadable_count,
       count(*) FILTER (WHERE rounded) AS rounded_count,
       min(text) FILTER (WHERE NOT blank AND NOT readable) AS least_unreadable,
       unreadable_count = 0 AS passed
FROM readings
GROUP BY table_name, column_name
