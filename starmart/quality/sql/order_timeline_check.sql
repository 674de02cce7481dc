-- uses: staged_orders
WITH steps AS (
    SELECT order_id, unnest([1, 2, 3, 4]) AS place,
           unnest(['purchase', 'approved', 'shipped', 'delivered']) AS step,
           unnest([purchased, approved, shipped, delivered]) AS step_date
    FROM staged_orders WHERE is_current
)
SELECT order_id, later.step, later.step_date,
       (max(earlier.step_date) - later.step_date)::INT AS days_early
FROM steps later JOIN steps earlier USING (order_id)
WHERE earlier.place < later.place AND earlier.step_date > later.step_date
GROUP BY order_id, later.step, later.step_date
