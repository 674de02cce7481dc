-- uses: weather_documents
SELECT file_name, received_at, verdict, len(hours)::INT AS entry_count,
       list_unique(hours)::INT AS distinct_hours,
       (len(hours) - list_count(temperatures))::INT AS null_temperature,
       (len(hours) - list_count(humidities))::INT AS null_humidity,
       (len(hours) - list_count(rainfalls))::INT AS null_precipitation
FROM weather_documents WHERE verdict = 'sound'
UNION ALL BY NAME
SELECT file_name, received_at, verdict FROM weather_documents WHERE verdict <> 'sound'
