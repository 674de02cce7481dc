-- uses: item_facts, model_items
SELECT order_id, order_item_id, COLUMNS('_date_key$'), order_status, price, freight_value,
       count(product_id) AS main_count, count(*) - count(product_id) AS model_count
FROM (SELECT * FROM item_facts UNION ALL BY NAME SELECT * FROM model_items)
GROUP BY ALL
HAVING main_count <> model_count
