-- The scopes and windows of the valid runs.
SELECT DISTINCT run_id, scope_id, window_start, window_end
FROM listed_scopes JOIN (
    SELECT run_id, first_day AS window_start, last_day AS window_end
    FROM run_requests WHERE problem IS NULL AND run_mode <> 'backfill'
    UNION ALL
    SELECT run_id, day::DATE, day::DATE
    FROM (SELECT run_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS day
          FROM run_requests WHERE problem IS NULL AND run_mode = 'backfill')
) USING (run_id)
