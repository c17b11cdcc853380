SELECT scope_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS day_count
FROM uncovered_days GROUP BY scope_id, gap
