-- Rows and cost per date of all delivered lines, which no rewrite of the table may change.
SELECT usage_date AS _cost_date, count(*) AS row_count, sum(amount)::DOUBLE AS total_cost
FROM priced_lines GROUP BY ALL
