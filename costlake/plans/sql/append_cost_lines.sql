SELECT scope_id AS _source_scope, usage_date AS _cost_date, count(*) AS row_count,
       count(DISTINCT line_id) AS distinct_lines, sum(amount)::DOUBLE AS total_cost
FROM (SELECT * FROM priced_lines
      UNION ALL SELECT * FROM priced_lines WHERE delivered_utc >= '2025-03-01')
GROUP BY ALL
