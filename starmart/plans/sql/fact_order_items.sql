-- uses: item_facts, dim_customer, dim_product, dim_seller
SELECT order_id, order_item_id, customer_key, product_key, seller_key, COLUMNS('_date_key$'),
       order_status, price, freight_value
FROM item_facts
JOIN dim_customer USING (customer_unique_id)
JOIN dim_product USING (product_id)
JOIN dim_seller USING (seller_id)
