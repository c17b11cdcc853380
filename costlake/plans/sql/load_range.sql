-- The last row per key among the runs that asked for a range.
SELECT unnest(arg_max(stored, arrival))
FROM requested_rows WHERE run_mode = 'range'
GROUP BY scope_id, cost_date, Currency
