SELECT 'stored' AS target, true AS table_exists, count(*) AS total_rows,
       count(DISTINCT [_cost_date]) AS partition_count,
       count(DISTINCT _source_scope_name) AS scope_count,
       min(_cost_date) AS min_date, max(_cost_date) AS max_date
FROM stored_lines
UNION ALL SELECT 'missing', false, NULL, NULL, NULL, NULL, NULL
