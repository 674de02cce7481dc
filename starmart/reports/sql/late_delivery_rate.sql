-- uses: item_facts
SELECT count(DISTINCT order_id) AS orders_with_dates,
       count(DISTINCT order_id) FILTER (WHERE delivered > estimated) AS late_orders,
       (round(10000 * late_orders / nullif(orders_with_dates, 0)) / 100)
           ::DECIMAL(5, 2) AS late_percent
FROM item_facts
WHERE delivered - estimated IS NOT NULL
