-- The CSV exports, with the names that follow from their paths.
SELECT file_path, content,
       regexp_replace(string_split(file_path, '/')[-1], '(_dataset)?\.csv$', '') AS stem,
       CASE WHEN starts_with(stem, 'shop_') THEN stem ELSE 'shop_' || stem END AS table_name
FROM export_files
WHERE ends_with(file_path, '.csv')
