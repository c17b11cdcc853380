-- What became of each work item.
SELECT run_id, scope_id, window_start, window_end, scope_name,
       coalesce(v.status, 'not_fetched') AS status,
       CASE WHEN v.status = 'ok' THEN row_count ELSE 0 END AS rows_written,
       CASE WHEN v.status = 'failed' THEN last_page END AS failed_page
FROM work_items
JOIN scope_names USING (scope_id)
LEFT JOIN report_verdicts v USING (run_id, scope_id, window_start, window_end)
