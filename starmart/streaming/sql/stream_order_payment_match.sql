-- uses: staged_orders, staged_payments
SELECT order_id,
       CASE WHEN count(o.standing) = 0 THEN 'payment_only' WHEN count(p.standing) = 0
           THEN 'order_only'
            ELSE 'matched' END AS match_state,
       order_status, count(payment_sequential) AS payment_count,
       coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS paid_total
FROM (FROM staged_orders WHERE is_current) o
FULL JOIN (FROM staged_payments WHERE is_current) p USING (order_id)
GROUP BY order_id, order_status
