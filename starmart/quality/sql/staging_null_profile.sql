-- uses: staged_cells, null_tokens
SELECT table_name, column_name, count(*) FILTER (WHERE staged) AS row_count,
       row_count - count(text) AS null_count,
       count(*) FILTER (WHERE regexp_full_match(text, ' *')) AS blank_count,
       count(*) FILTER (WHERE token <> '') AS token_count, max(length(text))::INT AS max_length
FROM staged_cells LEFT JOIN null_tokens ON token = text
GROUP BY table_name, column_name
