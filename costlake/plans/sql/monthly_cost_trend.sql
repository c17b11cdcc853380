WITH months AS (
    SELECT subscription_id, service_name, currency, usage_month, sum(amount) AS amount
    FROM charges WHERE usage_date IS NOT NULL GROUP BY ALL
)
SELECT m.* EXCLUDE (amount), m.amount::DOUBLE AS total_cost, p.amount::DOUBLE AS previous_cost,
       (m.amount - p.amount)::DOUBLE AS cost_change,
       CASE WHEN p.amount > 0 THEN cost_change / previous_cost END AS change_ratio
FROM months m
LEFT JOIN months p ON p.subscription_id IS NOT DISTINCT FROM m.subscription_id
                  AND p.service_name IS NOT DISTINCT FROM m.service_name
                  AND p.currency IS NOT DISTINCT FROM m.currency
                  AND p.usage_month + INTERVAL 1 MONTH = m.usage_month
