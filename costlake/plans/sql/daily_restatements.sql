WITH readings AS (
    SELECT scope_id, cost_date, Currency AS currency, run_id, arrival, PreTaxCost AS cost
    FROM sound_rows
    QUALIFY arrival = max(arrival) OVER (
        PARTITION BY run_id, scope_id, window_start, window_end, cost_date, Currency)
), chained AS (
    SELECT *, lag(run_id) OVER same_key AS old_run_id, lag(cost) OVER same_key AS old_cost
    FROM readings WINDOW same_key AS (PARTITION BY scope_id, cost_date, currency ORDER BY arrival)
)
SELECT scope_id, cost_date, currency,
       row_number() OVER (PARTITION BY scope_id, cost_date, currency ORDER BY arrival)::INT
           AS change_no,
       old_run_id, run_id AS new_run_id, old_cost, cost AS new_cost
FROM chained WHERE old_run_id IS NOT NULL AND old_cost IS DISTINCT FROM cost
