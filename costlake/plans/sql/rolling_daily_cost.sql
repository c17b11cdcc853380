SELECT scope_id, cost_date, currency, coalesce(cost, 0) AS day_cost,
       sum(amount) OVER (series RANGE INTERVAL 6 DAY PRECEDING)::DOUBLE AS cost_7d,
       sum(amount) OVER (series RANGE INTERVAL 29 DAY PRECEDING)::DOUBLE AS cost_30d,
       sum(amount) OVER (PARTITION BY scope_id, currency, date_trunc('month', cost_date)
                         ORDER BY cost_date)::DOUBLE AS month_to_date,
       count(*) OVER (series RANGE INTERVAL 29 DAY PRECEDING)::INT AS days_30d
FROM latest_days
WINDOW series AS (PARTITION BY scope_id, currency ORDER BY cost_date)
