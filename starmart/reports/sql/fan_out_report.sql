-- uses: item_facts, payment_facts
WITH pairs AS (
    SELECT order_id, price, payment_value,
           dense_rank() OVER (PARTITION BY order_id ORDER BY order_item_id) AS nth_item,
           dense_rank() OVER (PARTITION BY order_id ORDER BY payment_sequential) AS nth_payment
    FROM item_facts JOIN payment_facts USING (order_id)
)
SELECT count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (WHERE nth_item + nth_payment > 2) AS multiplied_orders,
       count(*) FILTER (WHERE nth_payment = 1) AS item_rows,
       count(*) FILTER (WHERE nth_item = 1) AS payment_rows,
       count(*) AS paired_rows, coalesce(max(nth_payment), 0) AS max_payments,
       coalesce(sum(price) FILTER (WHERE nth_payment = 1), 0)::DECIMAL(24, 2) AS true_price,
       coalesce(sum(price), 0)::DECIMAL(24, 2) AS paired_price,
       coalesce(sum(payment_value) FILTER (WHERE nth_item = 1), 0)::DECIMAL(24, 2) AS true_payment,
       coalesce(sum(payment_value), 0)::DECIMAL(24, 2) AS paired_payment
FROM pairs
