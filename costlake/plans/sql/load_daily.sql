-- The last row per key among the runs that asked for one day.
SELECT unnest(arg_max(stored, arrival))
FROM requested_rows WHERE run_mode IN ('date', 'yesterday')
GROUP BY scope_id, cost_date, Currency
