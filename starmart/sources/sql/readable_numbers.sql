-- Every staged text that reads as a number, and what it is as an integer and as money.
SELECT text, value,
       CASE WHEN NOT contains(text, '.') THEN value::INT END AS whole,
       CASE WHEN abs(round(value, 2)) < 100000000 THEN round(value, 2)::DECIMAL(10, 2) END AS money
FROM (
    SELECT text, try_cast(trim(text, ' ') AS DECIMAL(18, 6)) AS value
    FROM (
        SELECT unnest([order_item_id, price, freight_value]) AS text FROM raw_order_items
        UNION SELECT unnest([payment_sequential, payment_installments, payment_value])
        FROM raw_order_payments
        UNION SELECT review_score FROM raw_order_reviews
        UNION SELECT product_weight_g FROM raw_products
    )
    WHERE regexp_full_match(text, ' *[+-]?\d{1,9}(\.\d{1,6})? *')
)
