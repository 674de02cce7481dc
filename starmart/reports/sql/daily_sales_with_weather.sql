-- uses: weather_hourly_latest, sold_items
SELECT *,
       (SELECT count(DISTINCT order_id) FROM sold_items WHERE purchased = full_date) AS order_count,
       (SELECT coalesce(sum(price), 0) FROM sold_items WHERE purchased = full_date)::DECIMAL(20, 2)
           AS sales
FROM (
    SELECT observed_at::DATE AS full_date, count(DISTINCT site) AS site_count,
           count(DISTINCT site) FILTER (WHERE precipitation_mm > 0) AS rainy_sites,
           avg(temperature_c) AS mean_temperature_c
    FROM weather_hourly_latest GROUP BY full_date
)
