-- Every data record as a map from header name to value, without its null tokens.
-- uses: csv_files, csv_fields, null_tokens
SELECT file_path, table_name,
       map_from_entries(coalesce(list((h.value, v.value)) FILTER (WHERE token IS NULL), []))
           AS cells
FROM csv_fields v
JOIN csv_fields h USING (file_path, field)
JOIN csv_files USING (file_path)
LEFT JOIN null_tokens ON token = v.value
WHERE h.record = 1 AND v.record > 1
GROUP BY file_path, table_name, v.record
