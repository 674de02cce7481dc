-- uses: weather_entries
SELECT DISTINCT ON (site, observed_at)
       site, observed_at, temperature_c, humidity_pct, precipitation_mm, source_file, loaded_at
FROM weather_entries
ORDER BY loaded_at DESC, source_file DESC, entry_index DESC
