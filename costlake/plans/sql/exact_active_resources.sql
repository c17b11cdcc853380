-- The exact figures that the sketches of active resources estimate.
SELECT 2 - grouping(service_name) - grouping(usage_month) AS rollup_level, service_name,
       usage_month, count(*) AS line_count, count(DISTINCT resource_id) AS resource_count,
       count(DISTINCT subscription_id) AS subscription_count
FROM priced_lines WHERE usage_date IS NOT NULL
GROUP BY ROLLUP (service_name, usage_month)
