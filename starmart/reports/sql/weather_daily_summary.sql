-- uses: weather_hourly_latest
SELECT site, observed_at::DATE AS local_date, count(*) AS hour_count,
       min(temperature_c) AS min_temperature_c, max(temperature_c) AS max_temperature_c,
       avg(temperature_c) AS mean_temperature_c, avg(humidity_pct) AS mean_humidity_pct,
       sum(w.precipitation_mm) AS precipitation_mm,
       count(*) FILTER (WHERE w.precipitation_mm > 0) AS rainy_hours
FROM weather_hourly_latest w
GROUP BY site, local_date
