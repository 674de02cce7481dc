-- Every field of every record; record 1 is the header.
-- uses: csv_files
WITH tokens AS (
    SELECT file_path, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (
        SELECT file_path, regexp_extract_all(
            regexp_replace(content, '^\x{FEFF}', '') || chr(10),
            '("([^"]|"")*"|[^,\r\n]*)(,|\r?\n)'
        ) AS found
        FROM csv_files
    )
), lines AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS text,
           count(*) FILTER (WHERE ends_with(token, chr(10))) OVER (
               PARTITION BY file_path ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING
                   AND 1 PRECEDING
           ) AS line
    FROM tokens
), filled AS (
    SELECT * FROM lines QUALIFY text <> '' OR count(*) OVER (PARTITION BY file_path, line) > 1
)
SELECT file_path,
       dense_rank() OVER (PARTITION BY file_path ORDER BY line) AS record,
       row_number() OVER (PARTITION BY file_path, line ORDER BY place) AS field,
       CASE WHEN starts_with(text, '"') THEN replace(text[2:-2], '""', '"') ELSE text END AS value
FROM filled
