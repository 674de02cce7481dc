-- uses: item_facts, payment_facts
SELECT order_id, count(order_item_id) AS item_count, count(payment_sequential) AS payment_count,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS price_total,
       coalesce(sum(freight_value), 0)::DECIMAL(20, 2) AS freight_total,
       coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS paid_total,
       (paid_total - price_total - freight_total)::DECIMAL(20, 2) AS balance
FROM (SELECT * FROM item_facts UNION ALL BY NAME SELECT * FROM payment_facts)
GROUP BY order_id
