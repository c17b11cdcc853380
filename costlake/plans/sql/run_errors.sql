SELECT w.run_id, w.scope_id,
       CASE WHEN status <> 'failed' THEN status WHEN outcome IS NULL THEN 'missing_page'
            WHEN outcome = 'unreadable' THEN outcome WHEN http_status = 400 THEN 'bad_request'
            WHEN http_status = 401 THEN 'credentials' WHEN http_status = 403 THEN 'permission'
            WHEN http_status = 429 THEN 'throttled' WHEN http_status >= 500 THEN 'server'
            ELSE 'other' END AS cause,
       count(*) AS error_count, min(w.window_start) AS first_day, max(w.window_end) AS last_day,
       list_sort(list_distinct(list(fetch_error))) AS messages
FROM work_outcomes w
LEFT JOIN judged_pages p
    ON p.run_id = w.run_id AND p.scope_id = w.scope_id AND p.window_start = w.window_start
    AND p.window_end = w.window_end AND page_no = failed_page
WHERE status NOT IN ('ok', 'empty')
GROUP BY ALL
UNION ALL
SELECT run_id, NULL, 'invalid_run', 1, NULL, NULL, [] FROM run_requests WHERE problem IS NOT NULL
