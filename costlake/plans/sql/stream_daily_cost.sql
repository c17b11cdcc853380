SELECT scope_id, usage_date, currency, sum(amount)::DOUBLE AS total_cost, count(*) AS line_count
FROM current_lines WHERE usage_date IS NOT NULL GROUP BY ALL
