-- uses: item_facts, dim_customer, dim_product, calendar_days
SELECT order_id, order_item_id, order_status, price, c.customer_city, c.customer_state,
       product_category_name_english AS category, seller_state,
       week(p.full_date)::INT AS purchase_week, dayname(a.full_date) AS approved_day_name,
       isodow(s.full_date) > 5 AS shipped_is_weekend, d.full_date AS delivered_date,
       e.full_date AS estimated_date
FROM item_facts
JOIN dim_customer c USING (customer_unique_id)
JOIN dim_product USING (product_id)
JOIN raw_sellers USING (seller_id)
LEFT JOIN calendar_days p ON p.full_date = purchased
LEFT JOIN calendar_days a ON a.full_date = approved
LEFT JOIN calendar_days s ON s.full_date = shipped
LEFT JOIN calendar_days d ON d.full_date = delivered
LEFT JOIN calendar_days e ON e.full_date = estimated
