-- uses: sold_items
WITH purchases AS (
    SELECT customer_unique_id, month,
           min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM sold_items WHERE in_calendar
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM purchases GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
       count(DISTINCT customer_unique_id) AS active_persons, cohort_size,
       (round(10000 * active_persons / nullif(cohort_size, 0)) / 100)
           ::DECIMAL(5, 2) AS retention_percent
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
