-- The last page of each report's chain: one past the unbroken run of linking pages from page 1.
SELECT run_id, scope_id, window_start, window_end,
       (1 + count(*) FILTER (links AND page_no = place))::INT AS last_page
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, scope_id, window_start, window_end, links
                                   ORDER BY page_no) AS place
      FROM (SELECT *, outcome = 'more' AND page_no >= 1 AS links FROM judged_pages))
GROUP BY ALL
