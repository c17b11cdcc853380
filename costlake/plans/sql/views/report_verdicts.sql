-- The status of every report.
SELECT run_id, scope_id, window_start, window_end, e.last_page, coalesce(row_count, 0) AS row_count,
       CASE WHEN c.last_page IS NULL THEN 'failed' WHEN dated < row_count THEN 'undated'
            WHEN row_count IS NULL THEN 'empty' ELSE 'ok' END AS status,
       status IN ('ok', 'empty') AS sound
FROM chain_ends e
LEFT JOIN complete_reports c USING (run_id, scope_id, window_start, window_end)
LEFT JOIN (SELECT run_id, scope_id, window_start, window_end,
                  count(*) AS row_count, count(cost_date) AS dated
           FROM daily_rows GROUP BY ALL) USING (run_id, scope_id, window_start, window_end)
