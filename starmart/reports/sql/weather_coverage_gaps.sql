-- uses: weather_hourly_latest
SELECT site, covered + INTERVAL 1 HOUR AS gap_start,
       lead(covered) OVER (PARTITION BY site ORDER BY covered) - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', gap_start, gap_end) + 1 AS missing_hours
FROM (
    SELECT DISTINCT site, date_trunc('hour', observed_at) AS covered
    FROM weather_hourly_latest WHERE temperature_c IS NOT NULL
)
QUALIFY missing_hours > 0
