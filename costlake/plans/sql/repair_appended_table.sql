SELECT usage_date AS _cost_date, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
       sum(amount)::DOUBLE AS cost_before, sum(amount) FILTER (kept)::DOUBLE AS cost_after
FROM (SELECT *, line_id IN (SELECT line_id FROM current_lines) AS kept FROM priced_lines)
GROUP BY ALL
