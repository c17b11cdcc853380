-- The series that forecasts are fitted to.
SELECT scope_id, currency, cost_date, cost FROM latest_days WHERE cost IS NOT NULL
