-- Every delivered line with its lineage.
SELECT l.* EXCLUDE (scope_id, delivered_at),
       scope_id AS _source_scope, scope_name AS _source_scope_name,
       delivered_at AT TIME ZONE 'UTC' AS _ingestion_timestamp,
       (delivered_at AT TIME ZONE 'UTC')::DATE AS _ingestion_date, usage_date AS _cost_date
FROM cost_lines l JOIN scope_names USING (scope_id)
