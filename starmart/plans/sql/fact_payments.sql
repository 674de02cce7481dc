-- uses: payment_facts, dim_customer
SELECT order_id, payment_sequential, customer_key, purchase_date_key, payment_type,
       payment_installments, payment_value
FROM payment_facts JOIN dim_customer USING (customer_unique_id)
