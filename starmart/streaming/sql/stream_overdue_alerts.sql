-- uses: staged_orders
-- For monthly exports: look at every order at the end of every month up to the latest export.
WITH exported AS (
    SELECT *, try_cast(regexp_extract(_source_file, '\d{4}-\d{2}') || '-01' AS DATE) AS named,
           last_day(coalesce(named, DATE '2016-01-01')) AS exported_on
    FROM staged_orders
    WHERE order_id IS NOT NULL
), month_ends AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(exported_on)), max(exported_on), INTERVAL 1 MONTH))) AS today
    FROM exported
), looks AS (
    SELECT order_id, today, estimated, delivered,
           coalesce(sold AND delivered IS NULL AND estimated < today, false) AS overdue
    FROM exported JOIN month_ends ON exported_on <= today
    QUALIFY row_number() OVER (PARTITION BY order_id, today ORDER BY exported_on DESC, standing) = 1
)
SELECT order_id, last(estimated ORDER BY today) AS estimated_date,
       min(today) FILTER (WHERE overdue) AS raised_on,
       if(last(overdue ORDER BY today), NULL, last_day(max(today) FILTER (WHERE overdue) + 1))
           AS cleared_on,
       CASE WHEN last(overdue ORDER BY today) THEN 'open'
            WHEN last(delivered ORDER BY today) IS NOT NULL THEN 'delivered'
            ELSE 'withdrawn' END AS state
FROM looks
GROUP BY order_id
HAVING bool_or(overdue)
