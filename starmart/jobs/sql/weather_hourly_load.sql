-- uses: weather_entries
SELECT * EXCLUDE (is_standing) FROM weather_entries WHERE is_standing
