-- uses: item_facts
SELECT seller_id, coalesce(sum(price) FILTER (WHERE sold), 0)::DECIMAL(20, 2) AS sales,
       count(DISTINCT order_id) FILTER (WHERE sold) AS sold_orders,
       count(DISTINCT customer_unique_id) FILTER (WHERE sold) AS buyer_count,
       count(DISTINCT order_id) FILTER (WHERE NOT sold) AS canceled_orders,
       count(DISTINCT order_id) FILTER (WHERE delivered - estimated IS NOT NULL)
           AS orders_with_dates,
       count(DISTINCT order_id) FILTER (WHERE delivered > estimated) AS late_orders,
       (round(10000 * late_orders / nullif(orders_with_dates, 0)) / 100)
           ::DECIMAL(5, 2) AS late_percent
FROM raw_sellers LEFT JOIN item_facts USING (seller_id)
GROUP BY seller_id
