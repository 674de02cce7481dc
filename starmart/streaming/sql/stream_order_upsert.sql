-- uses: staged_orders
SELECT order_id, customer_id, order_status, purchased_at, delivered_at, estimated_at,
       delivered > estimated AS is_late, _source_file AS source_file
FROM staged_orders
WHERE is_current
