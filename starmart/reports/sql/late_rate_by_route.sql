-- uses: item_facts
SELECT coalesce(s.seller_state, 'unknown') AS seller_state,
       coalesce(f.customer_state, 'unknown') AS customer_state,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (WHERE delivered > estimated) AS late_orders,
       (round(10000 * late_orders / nullif(order_count, 0)) / 100)
           ::DECIMAL(5, 2) AS late_percent
FROM item_facts f JOIN raw_sellers s USING (seller_id)
WHERE delivered - estimated IS NOT NULL
GROUP BY 1, 2
