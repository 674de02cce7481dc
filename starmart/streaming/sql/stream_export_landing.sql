-- uses: csv_records
SELECT file_path AS source_file, table_name, count(*) AS row_count FROM csv_records GROUP BY ALL
