WITH items AS (
    SELECT run_id, count(DISTINCT (window_start, window_end)) FILTER (done) AS windows,
           list_sort(list(DISTINCT scope_name) FILTER (done)) AS names,
           sum(rows_written) AS written, count(*) FILTER (NOT done) AS failures
    FROM (SELECT *, status IN ('ok', 'empty') AS done FROM work_outcomes) GROUP BY ALL
)
SELECT run_id, coalesce(windows, 0) AS windows_processed, coalesce(names, []) AS scopes_processed,
       coalesce(written, 0)::BIGINT AS total_rows, coalesce(failures, 1) AS error_count,
       error_count = 0 AS success,
       (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM load_runs
LEFT JOIN items USING (run_id)
LEFT JOIN (SELECT run_id, max(fetched_at) AS finished_at FROM response_pages GROUP BY ALL)
    USING (run_id)
