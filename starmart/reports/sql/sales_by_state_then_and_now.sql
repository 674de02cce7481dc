-- uses: sold_items, dim_customer
WITH ordered AS (
    SELECT coalesce(customer_state, 'unknown') AS state, sum(price) AS amount
    FROM sold_items GROUP BY 1
), latest AS (
    SELECT coalesce(c.customer_state, 'unknown') AS state, sum(price) AS amount
    FROM sold_items JOIN dim_customer c USING (customer_unique_id) GROUP BY 1
)
SELECT state, coalesce(ordered.amount, 0)::DECIMAL(20, 2) AS sales_as_ordered,
       coalesce(latest.amount, 0)::DECIMAL(20, 2) AS sales_latest,
       (sales_latest - sales_as_ordered)::DECIMAL(20, 2) AS shift
FROM ordered FULL JOIN latest USING (state)
