-- uses: csv_files, csv_fields
WITH declared AS (
    SELECT table_name[5:] AS source_name, list(column_name) AS wanted
    FROM information_schema.columns
    WHERE starts_with(table_name, 'raw_') AND table_name <> 'raw_order_reviews'
      AND column_name <> '_source_file'
    GROUP BY table_name
), headers AS (
    SELECT file_path, table_name[6:] AS source_name,
           coalesce(list(DISTINCT value) FILTER (WHERE record = 1), []) AS found
    FROM csv_files LEFT JOIN csv_fields USING (file_path)
    GROUP BY file_path, table_name
)
SELECT file_path, source_name,
       array_to_string(list_sort([c FOR c IN wanted IF NOT list_contains(found, c)]), ',')
           AS missing_columns,
       array_to_string(list_sort([c FOR c IN found IF NOT list_contains(wanted, c)]), ',')
           AS extra_columns,
       list_has_all(found, wanted) AS passed
FROM headers JOIN declared USING (source_name)
