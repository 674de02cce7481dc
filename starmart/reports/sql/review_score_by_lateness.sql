-- uses: current_reviews, staged_orders
SELECT CASE WHEN delivered - estimated IS NULL THEN 'unknown'
            WHEN delivered - estimated >= 8 THEN 'late_8_plus'
            WHEN delivered - estimated >= 1 THEN 'late_1_7' ELSE 'on_time' END AS lateness,
       count(*) AS review_count, count(DISTINCT order_id) AS order_count,
       avg(review_score) AS mean_score
FROM current_reviews JOIN staged_orders USING (order_id)
WHERE is_current AND review_score BETWEEN 1 AND 5
GROUP BY lateness
