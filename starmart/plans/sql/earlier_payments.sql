-- The current payments as they stood before the exports of 2018-01.
-- uses: staged_payments
SELECT * FROM staged_payments
WHERE _source_file < 'order_payments_2018-01' AND has_key
QUALIFY standing = min(standing) OVER (PARTITION BY order_id, payment_sequential)
