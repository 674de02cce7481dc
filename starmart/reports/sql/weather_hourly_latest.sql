-- uses: weather_hourly_load
SELECT DISTINCT ON (site, observed_at) * FROM weather_hourly_load
ORDER BY loaded_at DESC, source_file DESC, entry_index DESC
