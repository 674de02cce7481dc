-- uses: weather_hourly_load
SELECT (observed_at::DATE - strptime(source_file[-21:-14], '%Y%m%d')::DATE)::INT AS lead_days,
       count(*) AS entry_count, count(*) FILTER (WHERE change <> 0) AS changed_count,
       avg(change) AS mean_abs_change, max(change) AS max_abs_change
FROM (
    SELECT *, abs(temperature_c - first_value(temperature_c) OVER loads) AS change
    FROM weather_hourly_load
    WINDOW loads AS (
        PARTITION BY site, observed_at ORDER BY loaded_at DESC, source_file DESC, entry_index DESC
    )
    QUALIFY row_number() OVER loads > 1 AND change IS NOT NULL
)
GROUP BY lead_days
