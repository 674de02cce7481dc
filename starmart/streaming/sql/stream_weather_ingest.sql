-- uses: weather_hourly_load
SELECT source_file, loaded_at, count(*) AS row_count, min(observed_at) AS first_hour,
       max(observed_at) AS last_hour, max(temperature_c) AS max_temperature_c
FROM weather_hourly_load
GROUP BY source_file, loaded_at
