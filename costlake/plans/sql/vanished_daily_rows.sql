SELECT d.scope_id, cost_date, currency, cost AS stored_cost, d.run_id AS stored_run_id,
       count(*) AS later_reports, min(v.run_id) AS first_absent_run_id
FROM latest_days d
JOIN report_verdicts v ON v.scope_id = d.scope_id AND v.run_id > d.run_id
WHERE sound AND cost_date BETWEEN window_start AND window_end
GROUP BY ALL
