-- uses: item_facts, calendar_days
SELECT full_date, isodow(full_date) > 5 AS is_weekend,
       (SELECT count(*) FROM item_facts WHERE purchased = full_date) AS purchased_items,
       (SELECT count(*) FROM item_facts WHERE approved = full_date) AS approved_items,
       (SELECT count(*) FROM item_facts WHERE shipped = full_date) AS shipped_items,
       (SELECT count(*) FROM item_facts WHERE delivered = full_date) AS delivered_items,
       (SELECT count(*) FROM item_facts WHERE estimated = full_date) AS due_items
FROM calendar_days
