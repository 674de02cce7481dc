-- uses: staged_items, staged_orders
SELECT first_delay, last_delay, count(*) AS item_count
FROM (
    SELECT min(delay)::INT AS first_delay, max(delay)::INT AS last_delay
    FROM (
        SELECT order_id, order_item_id,
               date_diff('month', purchased, try_strptime(i._source_file[13:19], '%Y-%m')) AS delay
        FROM staged_items i JOIN staged_orders o USING (order_id)
        WHERE has_key AND o.is_current AND purchased IS NOT NULL
          AND regexp_full_match(i._source_file, 'order_items_\d{4}-(0[1-9]|1[0-2])\.csv')
    )
    GROUP BY order_id, order_item_id
)
GROUP BY first_delay, last_delay
