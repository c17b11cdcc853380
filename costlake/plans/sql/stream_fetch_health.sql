SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS page_count,
       count(*) FILTER (outcome = 'error' AND http_status = 429) AS throttled,
       count(*) FILTER (outcome = 'error' AND http_status IN (401, 403)) AS denied,
       count(fetch_error) - throttled - denied AS other_errors,
       count(*) FILTER (outcome = 'unreadable') AS unreadable,
       (count(fetch_error) + unreadable) / page_count AS failure_share
FROM judged_pages GROUP BY hour_start
