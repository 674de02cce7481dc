-- uses: warehouse_rebuild, earlier_item_facts, earlier_payments
SELECT *,
       (round(10000 * (observed_rows - baseline_rows) / nullif(baseline_rows, 0)) / 100)
           ::DECIMAL(20, 2) AS change_percent,
       observed_rows = baseline_rows AS matches
FROM (
    SELECT table_name, CASE table_name
               WHEN 'dim_customer' THEN (SELECT count(DISTINCT customer_unique_id)
               FROM earlier_orders)
               WHEN 'fact_order_items' THEN (SELECT count(*) FROM earlier_item_facts)
               WHEN 'fact_payments'
                   THEN (SELECT count(*) FROM earlier_payments JOIN earlier_orders USING (order_id))
               ELSE row_count
           END AS baseline_rows,
           row_count AS observed_rows
    FROM warehouse_rebuild
)
