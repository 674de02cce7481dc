-- uses: item_facts, earlier_item_facts
SELECT coalesce(purchase_date_key // 100, 0) AS month_key, count(*) AS item_count,
       count(DISTINCT order_id) AS order_count,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS price_total, reloaded
FROM (SELECT *, true AS reloaded FROM item_facts UNION ALL SELECT *, false FROM earlier_item_facts)
WHERE reloaded = (month_key IN (201711, 201712))
GROUP BY month_key, reloaded
