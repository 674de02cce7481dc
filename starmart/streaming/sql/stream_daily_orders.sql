-- uses: staged_orders
SELECT purchased AS purchase_date, count(DISTINCT order_id) AS order_count,
       min(purchased_at) AS first_purchase_at, max(purchased_at) AS last_purchase_at
FROM staged_orders
WHERE order_id IS NOT NULL AND purchased IS NOT NULL
GROUP BY purchased
