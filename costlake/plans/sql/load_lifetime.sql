-- The last row per key among the runs that asked for all history.
SELECT unnest(arg_max(stored, arrival))
FROM requested_rows WHERE run_mode = 'lifetime'
GROUP BY scope_id, cost_date, Currency
