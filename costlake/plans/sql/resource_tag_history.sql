WITH days AS (
    SELECT translate(resource_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS resource_key, usage_date, tags, cost_center
    FROM cost_lines WHERE usage_date IS NOT NULL AND resource_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY resource_key, usage_date)
), stretches AS (
    SELECT resource_key, tags, cost_center, min(usage_date) AS first_date,
           max(usage_date) AS last_date, count(*)::INT AS day_count
    FROM (SELECT *, row_number() OVER (PARTITION BY resource_key ORDER BY usage_date)
                  - row_number() OVER (PARTITION BY resource_key, tags, cost_center
                                       ORDER BY usage_date) AS stretch
          FROM days)
    GROUP BY resource_key, tags, cost_center, stretch
)
SELECT resource_key,
       row_number() OVER (PARTITION BY resource_key ORDER BY first_date)::INT AS version_no,
       * EXCLUDE (resource_key),
       last_date = max(last_date) OVER (PARTITION BY resource_key) AS is_current
FROM stretches
