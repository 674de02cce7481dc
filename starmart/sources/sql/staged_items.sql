-- All item rows, typed, with the current one of each key marked.
-- uses: readable_numbers
SELECT order_id, n.whole AS order_item_id, product_id, seller_id, p.money AS price,
       f.money AS freight_value, i.order_item_id AS sequence_text, i.price AS price_text,
       CASE WHEN p.money IS NOT NULL THEN p.value END AS unrounded, _source_file,
       row_number() OVER (
           PARTITION BY order_id, n.whole
           ORDER BY _source_file DESC, product_id DESC, seller_id DESC, i.price DESC,
                    i.freight_value DESC, i.order_item_id DESC
       ) AS standing,
       order_id IS NOT NULL AND n.whole IS NOT NULL AS has_key,
       standing = 1 AND has_key AS is_current
FROM raw_order_items i
LEFT JOIN readable_numbers n ON n.text = i.order_item_id
LEFT JOIN readable_numbers p ON p.text = i.price
LEFT JOIN readable_numbers f ON f.text = i.freight_value
