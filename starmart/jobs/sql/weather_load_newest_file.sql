-- uses: weather_hourly_load, weather_documents
SELECT * FROM weather_hourly_load
WHERE source_file IN (
    SELECT max(file_name) FROM weather_documents WHERE verdict <> 'bad_name' GROUP BY site
)
