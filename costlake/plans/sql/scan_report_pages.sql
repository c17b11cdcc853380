SELECT run_id, scope_id, window_start, window_end, page_no,
       coalesce(outcome, 'missing') AS outcome, http_status, body
FROM (SELECT w.*, unnest(generate_series(1, coalesce(last_page, 1)))::INT AS page_no
      FROM work_items w LEFT JOIN chain_ends USING (run_id, scope_id, window_start, window_end))
LEFT JOIN judged_pages USING (run_id, scope_id, window_start, window_end, page_no)
