-- uses: csv_files
SELECT object_key, local_bytes, size_bytes AS stored_bytes,
       CASE WHEN local_bytes = size_bytes THEN 'ok' WHEN local_bytes <> size_bytes
           THEN 'size_mismatch'
            WHEN size_bytes IS NULL THEN 'missing' ELSE 'unexpected' END AS status
FROM (
    SELECT 'raw/shop/' || stem || '/' || file_path AS object_key, strlen(content) AS local_bytes
    FROM csv_files
) FULL JOIN stored_objects USING (object_key)
