-- uses: csv_files, csv_fields, csv_records
SELECT table_name, file_count, count(cells) AS row_count, column_count,
       (row_count * column_count - coalesce(sum(cardinality(cells)), 0))::BIGINT AS null_cells
FROM (
    SELECT table_name, count(DISTINCT file_path) AS file_count,
           (count(DISTINCT value) FILTER (WHERE record = 1))::INT AS column_count
    FROM csv_files LEFT JOIN csv_fields USING (file_path) GROUP BY table_name
) LEFT JOIN csv_records USING (table_name)
GROUP BY table_name, file_count, column_count
