-- uses: sold_items
SELECT level, period, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_unique_id) AS buyer_count,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS sales,
       coalesce(sum(freight_value), 0)::DECIMAL(20, 2) AS freight
FROM (
    SELECT *, unnest(['all', 'year', 'quarter', 'month', 'weekday']) AS level,
           unnest(['all', strftime(purchased, '%Y'),
               strftime(purchased, '%Y-Q') || quarter(purchased),
                   strftime(purchased, '%Y-%m'), dayname(purchased)]) AS period
    FROM sold_items WHERE in_calendar
)
GROUP BY level, period
