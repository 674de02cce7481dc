-- uses: staged_cells
WITH parents(column_name, parent) AS (VALUES
    ('customer_id', 'raw_customers'), ('product_id', 'raw_products'),
    ('seller_id', 'raw_sellers'), ('order_id', 'raw_orders')
)
SELECT table_name, column_name, text AS missing_id, count(*) AS row_count
FROM staged_cells child JOIN parents USING (column_name)
WHERE text IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM staged_cells p
    WHERE p.table_name = parent AND p.column_name = child.column_name AND p.text = child.text
)
GROUP BY table_name, column_name, text
