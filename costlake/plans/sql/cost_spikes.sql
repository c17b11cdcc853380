WITH days AS (
    SELECT subscription_id, service_name, currency, usage_date,
           sum(amount)::DECIMAL(34, 11) AS amount
    FROM charges WHERE charge_type = 'Usage' AND usage_date IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, median(amount) OVER baseline AS usual, count(*) OVER baseline AS seen
    FROM days
    WINDOW baseline AS (PARTITION BY subscription_id, service_name, currency ORDER BY usage_date
                        RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT subscription_id, service_name, currency, usage_date, amount::DOUBLE AS day_cost,
       usual::DOUBLE AS median_cost, seen::INT AS baseline_days,
       day_cost / median_cost AS spike_ratio
FROM compared WHERE seen >= 14 AND usual > 0 AND amount > 3 * usual
