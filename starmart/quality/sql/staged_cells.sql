-- Every value of every staging table. A column without values has one row that is not `staged`.
SELECT table_name, column_name, text, cells.table_name IS NOT NULL AS staged
FROM information_schema.columns LEFT JOIN (
    SELECT 'raw_orders' AS table_name, *
    FROM raw_orders UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_order_items', *
    FROM raw_order_items UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_order_payments', *
    FROM raw_order_payments UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_order_reviews', *
    FROM raw_order_reviews UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_customers', *
    FROM raw_customers UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_products', *
    FROM raw_products UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_sellers', *
    FROM raw_sellers UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_category_translation', *
    FROM raw_category_translation UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
) cells USING (table_name, column_name)
WHERE starts_with(table_name, 'raw_') AND column_name <> '_source_file'
