-- All order rows, typed, with the current one of each key marked.
-- uses: readable_times
SELECT order_id, customer_id, order_status, _source_file,
       order_status NOT IN ('canceled', 'unavailable') AS sold,
       p.value AS purchased_at, d.value AS delivered_at, e.value AS estimated_at,
       p.value::DATE AS purchased, a.value::DATE AS approved, s.value::DATE AS shipped,
       d.value::DATE AS delivered, e.value::DATE AS estimated,
       strftime(p.value, '%Y%m%d')::INT AS purchase_date_key,
       strftime(a.value, '%Y%m%d')::INT AS approved_date_key,
       strftime(s.value, '%Y%m%d')::INT AS shipped_date_key,
       strftime(d.value, '%Y%m%d')::INT AS delivered_date_key,
       strftime(e.value, '%Y%m%d')::INT AS estimated_delivery_date_key,
       row_number() OVER (
           PARTITION BY order_id
           ORDER BY _source_file DESC, customer_id DESC, order_status DESC,
                    order_purchase_timestamp DESC, order_approved_at DESC,
                    order_delivered_carrier_date DESC, order_delivered_customer_date DESC,
                    order_estimated_delivery_date DESC
       ) AS standing,
       standing = 1 AND order_id IS NOT NULL AS is_current
FROM raw_orders
LEFT JOIN readable_times p ON p.text = order_purchase_timestamp
LEFT JOIN readable_times a ON a.text = order_approved_at
LEFT JOIN readable_times s ON s.text = order_delivered_carrier_date
LEFT JOIN readable_times d ON d.text = order_delivered_customer_date
LEFT JOIN readable_times e ON e.text = order_estimated_delivery_date
