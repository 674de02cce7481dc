-- All payment rows, typed, with the current one of each key marked.
-- uses: readable_numbers
SELECT order_id, n.whole AS payment_sequential, payment_type, i.whole AS payment_installments,
       v.money AS payment_value, p.payment_sequential AS sequence_text,
       CASE WHEN v.money IS NOT NULL THEN v.value END AS unrounded, _source_file,
       row_number() OVER (
           PARTITION BY order_id, n.whole
           ORDER BY _source_file DESC, payment_type DESC, p.payment_installments DESC,
                    p.payment_value DESC, p.payment_sequential DESC
       ) AS standing,
       order_id IS NOT NULL AND n.whole IS NOT NULL AS has_key,
       standing = 1 AND has_key AS is_current
FROM raw_order_payments p
LEFT JOIN readable_numbers n ON n.text = p.payment_sequential
LEFT JOIN readable_numbers i ON i.text = p.payment_installments
LEFT JOIN readable_numbers v ON v.text = p.payment_value
