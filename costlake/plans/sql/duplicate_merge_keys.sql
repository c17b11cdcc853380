SELECT scope_id, delivered_utc AS delivered_at, usage_date, resource_id, meter_id, subscription_id,
       count(*) AS line_count, count(DISTINCT item) AS variant_count, max(line_id) AS kept_line_id,
       (sum(amount) - arg_max(amount, line_id))::DOUBLE AS dropped_cost
FROM priced_lines
JOIN (SELECT line_id, row(*COLUMNS(* EXCLUDE (line_id))) AS item FROM cost_lines) USING (line_id)
GROUP BY ALL HAVING count(*) > 1
