WITH sides AS (
    SELECT usage_date, resource_id, meter_id, subscription_id, scope_id, line_id,
           delivered_at AT TIME ZONE 'UTC' >= '2025-03-01' AS incoming,
           list_value(unpack(COLUMNS(* EXCLUDE (line_id, scope_id, delivered_at))::VARCHAR)) AS item
    FROM cost_lines
), paired AS (
    SELECT usage_date, resource_id, meter_id, subscription_id, scope_id,
           max(line_id) FILTER (NOT incoming) AS stored_line_id,
           max(line_id) FILTER (incoming) AS incoming_line_id,
           arg_max(item, line_id) FILTER (NOT incoming) AS before,
           arg_max(item, line_id) FILTER (incoming) AS after
    FROM sides GROUP BY ALL
)
SELECT usage_date, resource_id, meter_id, subscription_id, scope_id,
       CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'untouched'
            ELSE 'update' END AS merge_action,
       stored_line_id, incoming_line_id,
       CASE WHEN merge_action = 'update' THEN
           len([pair FOR pair IN list_zip(before, after) IF pair[1] IS DISTINCT FROM pair[2]])::INT
       END AS changed_columns
FROM paired
