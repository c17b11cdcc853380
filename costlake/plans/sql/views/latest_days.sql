-- The last row of each scope, day and currency.
SELECT scope_id, cost_date, Currency AS currency, PreTaxCost AS cost, run_id, stored,
       coalesce(PreTaxCost::VARCHAR::DECIMAL(30, 10), 0) AS amount
FROM sound_rows
QUALIFY arrival = max(arrival) OVER (PARTITION BY scope_id, cost_date, Currency)
