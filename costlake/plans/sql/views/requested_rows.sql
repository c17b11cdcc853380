-- The rows of the sound reports that a valid run asked for.
SELECT s.*, run_mode, sink, write_mode
FROM sound_rows s
JOIN work_items USING (run_id, scope_id, window_start, window_end)
JOIN run_requests USING (run_id)
