-- uses: item_facts, earlier_item_facts
WITH stored AS (
    SELECT order_id, order_item_id, customer_unique_id, product_id, seller_id,
           COLUMNS('_date_key$'),
           order_status, price, freight_value
    FROM earlier_item_facts
), rebuilt AS (
    SELECT order_id, order_item_id, customer_unique_id, product_id, seller_id,
           COLUMNS('_date_key$'),
           order_status, price, freight_value
    FROM item_facts
)
SELECT rebuilt.*, CASE WHEN stored.order_id IS NULL THEN 'inserted'
                       WHEN stored IS DISTINCT FROM rebuilt THEN 'updated'
                           ELSE 'unchanged' END AS action
FROM rebuilt LEFT JOIN stored USING (order_id, order_item_id)
