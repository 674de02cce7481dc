-- The current customer rows that stand for a person.
SELECT customer_id, customer_unique_id, customer_city, customer_state
FROM raw_customers
QUALIFY customer_unique_id IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY customer_id
    ORDER BY _source_file DESC, customer_unique_id DESC, customer_city DESC, customer_state DESC
)
