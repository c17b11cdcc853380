-- Reports whose chain ends on a readable page.
SELECT e.* FROM chain_ends e JOIN judged_pages USING (run_id, scope_id, window_start, window_end)
WHERE page_no = last_page AND outcome = 'last'
