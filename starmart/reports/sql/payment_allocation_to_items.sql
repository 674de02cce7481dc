-- uses: item_facts, payment_facts
WITH weighted AS (
    SELECT *, (greatest(coalesce(price, 0) + coalesce(freight_value, 0), 0) * 100)::HUGEINT
        AS cents,
           if(sum(cents) OVER (PARTITION BY order_id) = 0, 1, cents) AS weight
    FROM item_facts
), running AS (
    SELECT *, coalesce(paid, 0) * sum(weight) OVER (PARTITION BY order_id ORDER BY order_item_id)
        AS top,
           sum(weight) OVER (PARTITION BY order_id) AS bottom,
           sign(top) * ((2 * abs(top) + bottom) // (2 * bottom)) AS reached
    FROM weighted LEFT JOIN (
        SELECT order_id, (sum(payment_value) * 100)::HUGEINT AS paid FROM payment_facts GROUP BY 1
    ) USING (order_id)
)
SELECT order_id, order_item_id, product_id, seller_id,
       ((reached - lag(reached, 1, 0) OVER (PARTITION BY order_id ORDER BY order_item_id))::BIGINT
        * 0.01)::DECIMAL(20, 2) AS allocated_value
FROM running
