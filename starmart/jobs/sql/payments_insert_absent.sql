-- uses: earlier_payments
SELECT order_id, payment_sequential, payment_type, payment_value, _source_file AS source_file,
       inserted
FROM (
    SELECT *, false AS inserted FROM earlier_payments
    UNION ALL
    SELECT *, true FROM staged_payments
    ANTI JOIN earlier_payments USING (order_id, payment_sequential)
    WHERE is_current
)
