SELECT customer_unique_id, list_unique(list(customer_city))::BIGINT AS city_count,
       list_unique(list(customer_state))::BIGINT AS state_count
FROM raw_customers
GROUP BY customer_unique_id
HAVING greatest(city_count, state_count) > 1
