SELECT scope_id, count(*) AS report_count, count(*) FILTER (NOT sound) AS failed_count,
       last_good AS last_good_run_id, max(window_end) FILTER (sound) AS covered_through,
       last_cost_date,
       CASE WHEN covered_through IS NOT NULL
            THEN greatest(DATE '2025-03-31' - covered_through, 0)::INT END AS days_behind,
       count(*) FILTER (last_good IS NULL OR run_id > last_good) AS failures_since
FROM (SELECT *, max(run_id) FILTER (sound) OVER (PARTITION BY scope_id) AS last_good
      FROM report_verdicts)
LEFT JOIN (SELECT scope_id, max(cost_date) AS last_cost_date FROM sound_rows GROUP BY ALL)
    USING (scope_id)
GROUP BY scope_id, last_good, last_cost_date
