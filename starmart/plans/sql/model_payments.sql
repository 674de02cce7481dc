-- The payment fact model, without keys: every match gives a row.
-- uses: staged_payments, staged_orders
SELECT order_id, payment_sequential, purchase_date_key, payment_type, payment_installments,
       payment_value
FROM staged_payments JOIN staged_orders USING (order_id) JOIN raw_customers USING (customer_id)
WHERE customer_unique_id IS NOT NULL
