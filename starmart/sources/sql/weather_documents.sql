-- Every distinct delivery, parsed, with its verdict.
WITH bodies AS (
    SELECT DISTINCT file_name, received_at, CASE WHEN json_valid(body) THEN body END AS doc
    FROM weather_files
), parts AS (
    SELECT *, regexp_extract(file_name, '^weather_([a-z0-9]+)_(\d{8}T\d{6})Z\.json$', 1) AS site,
           try_strptime(file_name[-21:-7], '%Y%m%dT%H%M%S') AS fetched_at,
           json_extract_string(doc, '$.hourly.time[*]') AS times,
           [try_strptime(t, '%Y-%m-%dT%H:%M') FOR t IN times
            IF regexp_full_match(t, '\d{4}-\d\d-\d\dT\d\d:\d\d')] AS hours,
           try_cast(json_extract(doc, '$.hourly.temperature_2m[*]') AS DOUBLE[]) AS temperatures,
           try_cast(json_extract(doc, '$.hourly.relative_humidity_2m[*]') AS DOUBLE[])
               AS humidities,
           try_cast(json_extract(doc, '$.hourly.precipitation[*]') AS DOUBLE[]) AS rainfalls,
           try_cast(json_extract(doc, '$.latitude') AS DOUBLE) AS latitude,
           try_cast(json_extract(doc, '$.longitude') AS DOUBLE) AS longitude,
           ['UBIGINT', 'BIGINT', 'DOUBLE'] AS numeric_types
    FROM bodies
)
SELECT * EXCLUDE (doc, numeric_types), CASE
    WHEN site = '' OR fetched_at IS NULL THEN 'bad_name'
    WHEN (
        list_contains(numeric_types, json_type(doc, '$.latitude'))
        AND list_contains(numeric_types, json_type(doc, '$.longitude'))
        AND json_type(doc, ['$.hourly.time', '$.hourly.temperature_2m',
                            '$.hourly.relative_humidity_2m', '$.hourly.precipitation'])
            = ['ARRAY', 'ARRAY', 'ARRAY', 'ARRAY']
        AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.hourly.time[*]'))
        AND list_has_all(
            numeric_types || ['NULL'],
            json_type(doc, '$.hourly.temperature_2m[*]')
            || json_type(doc, '$.hourly.relative_humidity_2m[*]')
            || json_type(doc, '$.hourly.precipitation[*]')
        )
    ) IS NOT TRUE THEN 'bad_document'
    WHEN list_unique([len(times), len(temperatures), len(humidities), len(rainfalls)]) > 1
        THEN 'uneven'
    WHEN len(times) = 0 THEN 'empty'
    WHEN list_count(hours) < len(times) THEN 'bad_time'
    ELSE 'sound'
END AS verdict
FROM parts
