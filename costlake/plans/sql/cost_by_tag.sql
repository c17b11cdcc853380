SELECT tag_key, tag_value, usage_month, currency, sum(amount)::DOUBLE AS total_cost,
       count(*) AS charge_count
FROM charges LEFT JOIN line_tags USING (line_id) GROUP BY ALL
