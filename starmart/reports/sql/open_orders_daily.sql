-- uses: sold_items, calendar_days
SELECT full_date, count(DISTINCT order_id) AS open_orders,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS open_value,
       count(DISTINCT order_id) FILTER (WHERE estimated < full_date) AS overdue_orders
FROM calendar_days
LEFT JOIN sold_items ON purchased <= full_date
    AND full_date < coalesce(delivered, DATE '9999-12-31')
GROUP BY full_date
