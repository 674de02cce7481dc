-- uses: item_facts, payment_facts, model_items, model_payments
WITH staged(fact_name, source_rows, source_total) AS (
    SELECT 'fact_order_items', count(*), coalesce(sum(unrounded), 0) FROM staged_items
    UNION ALL SELECT 'fact_payments', count(*), coalesce(sum(unrounded), 0) FROM staged_payments
), lines(build, fact_name, order_id, sequence, amount) AS (
    SELECT 'main', 'fact_order_items', order_id, order_item_id, price FROM item_facts
    UNION ALL SELECT 'model', 'fact_order_items', order_id, order_item_id, price FROM model_items
    UNION ALL SELECT 'main', 'fact_payments', order_id, payment_sequential, payment_value
    FROM payment_facts
    UNION ALL SELECT 'model', 'fact_payments', order_id, payment_sequential, payment_value
    FROM model_payments
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY build, fact_name, order_id, sequence) AS nth
    FROM lines
)
SELECT build, fact_name, source_rows, count(nth) AS fact_rows,
       count(*) FILTER (WHERE nth = 2) AS duplicate_keys, source_total,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS fact_total,
       source_rows = fact_rows AND source_total = fact_total AND duplicate_keys = 0 AS reconciled
FROM (SELECT *, unnest(['main', 'model']) AS build FROM staged)
LEFT JOIN numbered USING (build, fact_name)
GROUP BY build, fact_name, source_rows, source_total
