-- uses: current_reviews, placed_orders, dim_customer
SELECT review_id, order_id, customer_key, purchase_date_key,
       strftime(created_at, '%Y%m%d')::INT AS review_date_key, review_score,
       coalesce(regexp_matches(review_comment, '[^ ]'), false) AS has_comment
FROM current_reviews JOIN placed_orders USING (order_id)
JOIN dim_customer USING (customer_unique_id)
