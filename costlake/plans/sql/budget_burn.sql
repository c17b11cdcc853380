WITH budgets AS (
    SELECT budget_id, scope_id, date_trunc('month', budget_month)::DATE AS month, currency, amount
    FROM scope_budgets WHERE budget_month IS NOT NULL
    QUALIFY budget_id = max(budget_id) OVER (PARTITION BY scope_id, month, currency)
), costs AS (
    SELECT budget_id, cost_date, d.amount, max(cost_date) OVER (PARTITION BY budget_id) AS latest
    FROM budgets b JOIN latest_days d
        ON b.scope_id = d.scope_id AND b.currency IS NOT DISTINCT FROM d.currency
    WHERE cost IS NOT NULL
), rates AS (
    SELECT budget_id, latest, sum(amount) AS recent, count(*)::INT AS n
    FROM costs WHERE cost_date > latest - 28 GROUP BY ALL
), running AS (
    SELECT days.*, latest, recent, n, sum(coalesce(c.amount, 0)) OVER so_far AS spent,
           (count(*) FILTER (day > latest) OVER so_far)::INT AS ahead
    FROM (SELECT *, unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE AS day
          FROM budgets WHERE amount IS NOT NULL) days
    LEFT JOIN rates USING (budget_id)
    LEFT JOIN (SELECT budget_id, cost_date AS day, amount FROM costs) c USING (budget_id, day)
    WINDOW so_far AS (PARTITION BY budget_id ORDER BY day)
)
SELECT scope_id, month AS budget_month, currency, amount AS budget, latest AS last_day,
       recent / n AS daily_rate,
       CASE WHEN latest IS NOT NULL THEN arg_max(spent, day)::DOUBLE END AS month_to_date,
       month_to_date + daily_rate * max(ahead) AS forecast_cost,
       min(day) FILTER (spent * n + recent * ahead > amount::VARCHAR::DECIMAL(30, 10) * n)
           AS run_out_date,
       CASE WHEN latest IS NULL THEN 'no_data' WHEN run_out_date <= latest THEN 'exceeded'
            WHEN run_out_date > latest THEN 'at_risk' ELSE 'within' END AS status
FROM running GROUP BY scope_id, month, currency, amount, latest, recent, n
