SELECT scope_id, min(day) AS window_start, max(day) AS window_end,
       window_start || CASE WHEN count(*) = 1 THEN '' ELSE '_to_' || window_end END AS window_label
FROM uncovered_days, (SELECT max(fetched_at AT TIME ZONE 'UTC')::DATE AS as_of FROM response_pages)
WHERE day BETWEEN as_of - INTERVAL 13 MONTH AND as_of
GROUP BY scope_id, gap, date_trunc('month', day)
