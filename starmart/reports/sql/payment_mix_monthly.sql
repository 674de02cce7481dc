-- uses: payment_facts
SELECT *, (round(1000000 * paid_total / nullif(100 * sum(paid_total)
    OVER (PARTITION BY month), 0)) / 100)
           ::DECIMAL(20, 2) AS share_percent
FROM (
    SELECT date_trunc('month', purchased)::DATE AS month,
           coalesce(p.payment_type, 'unknown') AS payment_type, count(*) AS payment_count,
           count(DISTINCT order_id) AS order_count,
           count(*) FILTER (WHERE payment_installments > 1) AS installment_payments,
           coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS paid_total
    FROM payment_facts p
    WHERE sold AND year(purchased) BETWEEN 2016 AND 2019
    GROUP BY 1, 2
)
