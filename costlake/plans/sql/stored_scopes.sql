SELECT _source_scope_name, count(DISTINCT _source_scope) AS scope_count, count(*) AS row_count,
       min(usage_date) AS first_date, max(usage_date) AS last_date
FROM stored_lines GROUP BY ALL
