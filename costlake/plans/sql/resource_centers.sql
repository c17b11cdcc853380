-- Each resource's latest group and cost center, and whether a model may learn from it.
SELECT center IS NOT NULL AND first_used < '2025-03-01' AS trains, resource_key, resource_group,
       center
FROM (SELECT translate(resource_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                 AS resource_key,
             arg_max_null(resource_group, line_id) AS resource_group,
             nullif(arg_max_null(cost_center, line_id), '') AS center, min(usage_date) AS first_used
      FROM cost_lines WHERE usage_date IS NOT NULL AND resource_id IS NOT NULL GROUP BY ALL)
