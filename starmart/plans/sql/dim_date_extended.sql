-- uses: calendar_days, staged_orders
SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date, year(full_date)::INT AS year,
       quarter(full_date)::INT AS quarter, month(full_date)::INT AS month,
       day(full_date)::INT AS day, week(full_date)::INT AS week_of_year,
       isodow(full_date)::INT AS day_of_week, dayname(full_date) AS day_name,
       day_of_week > 5 AS is_weekend, year NOT BETWEEN 2016 AND 2019 AS is_extension
FROM (
    SELECT full_date FROM calendar_days
    UNION
    SELECT unnest([purchased, approved, shipped, delivered, estimated])
    FROM staged_orders WHERE is_current
)
WHERE full_date IS NOT NULL
