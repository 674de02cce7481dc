-- uses: payment_facts, model_payments
SELECT order_id, payment_sequential, purchase_date_key, payment_type, payment_installments,
       payment_value, count(customer_id) AS main_count, count(*) - count(customer_id) AS model_count
FROM (SELECT * FROM payment_facts UNION ALL BY NAME SELECT * FROM model_payments)
GROUP BY ALL
HAVING main_count <> model_count
