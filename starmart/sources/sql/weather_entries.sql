-- The hourly entries of all sound deliveries, with those of each file's last one marked.
-- uses: weather_documents
SELECT file_name AS source_file, (generate_subscripts(hours, 1) - 1)::INT AS entry_index, site,
       unnest(hours) AS observed_at, unnest(temperatures) AS temperature_c,
       unnest(humidities) AS humidity_pct, unnest(rainfalls) AS precipitation_mm,
       latitude, longitude, received_at AS loaded_at,
       received_at = max(received_at) OVER (PARTITION BY file_name) AS is_standing
FROM weather_documents
WHERE verdict = 'sound'
