SELECT scope_id, strftime(usage_date, '%Y%m%d')::BIGINT AS UsageDate, currency AS Currency,
       sum(amount)::DOUBLE AS PreTaxCost, count(*) AS line_count
FROM current_lines WHERE usage_date IS NOT NULL GROUP BY ALL
