-- The payment facts, by business ids and dates.
-- uses: staged_payments, placed_orders
SELECT o.*, payment_sequential, payment_type, payment_installments, payment_value
FROM staged_payments JOIN placed_orders o USING (order_id)
WHERE is_current
