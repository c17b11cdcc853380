-- The last row per key among the backfills.
SELECT unnest(arg_max(stored, arrival))
FROM requested_rows WHERE run_mode = 'backfill'
GROUP BY scope_id, cost_date, Currency
