-- uses: source_key_uniqueness, item_facts, payment_facts
WITH figures(check_name, expected, observed) AS (
    SELECT if(table_name = 'raw_orders', 'order_key', 'item_key'), total_rows, distinct_keys
    FROM source_key_uniqueness WHERE table_name <> 'raw_order_payments'
    UNION ALL SELECT 'item_rows', (SELECT count(*) FROM staged_items), count(*) FROM item_facts
    UNION ALL SELECT 'payment_rows', (SELECT count(*) FROM staged_payments), count(*)
    FROM payment_facts
    UNION ALL SELECT 'item_price', (SELECT sum(unrounded) FROM staged_items), sum(price)
    FROM item_facts
)
SELECT check_name, coalesce(f.expected, 0)::DECIMAL(38, 6) AS expected,
       coalesce(f.observed, 0)::DECIMAL(38, 6) AS observed,
       coalesce(f.expected, 0) = coalesce(f.observed, 0)::DECIMAL(38, 6) AS passed
FROM figures f
