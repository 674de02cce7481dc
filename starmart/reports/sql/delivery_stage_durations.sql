-- uses: item_facts
WITH durations AS (
    SELECT DISTINCT order_id, date_trunc('month', purchased)::DATE AS month,
           unnest(['approval', 'handling', 'transit', 'total']) AS stage,
           unnest([approved - purchased, shipped - approved, delivered - shipped,
                   delivered - purchased]) AS days
    FROM item_facts WHERE year(purchased) BETWEEN 2016 AND 2019
), sorted AS (
    SELECT month, stage, count(*) FILTER (WHERE days >= 0) AS order_count,
           count(*) FILTER (WHERE days < 0) AS negative_orders,
           list(days::INT ORDER BY days) FILTER (WHERE days >= 0) AS ascending
    FROM durations WHERE days IS NOT NULL GROUP BY month, stage
)
SELECT * EXCLUDE (ascending), ascending[(order_count + 1) // 2] AS median_days,
       ascending[(9 * order_count + 9) // 10] AS p90_days, ascending[-1] AS max_days
FROM sorted
