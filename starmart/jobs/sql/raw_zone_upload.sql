-- uses: csv_files
SELECT stem AS table_name, count(*) AS object_count, sum(strlen(content))::BIGINT AS total_bytes,
       count(*) AS verified_count
FROM csv_files
GROUP BY stem
