-- Every staged text that reads as a time, and that time.
SELECT text, try_cast(trim(text, ' ') AS TIMESTAMP) AS value
FROM (
    SELECT unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date, order_estimated_delivery_date]) AS text
    FROM raw_orders
    UNION SELECT review_created_at FROM raw_order_reviews
)
WHERE regexp_full_match(text, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
  AND year(try_cast(trim(text, ' ') AS TIMESTAMP)) >= 1
