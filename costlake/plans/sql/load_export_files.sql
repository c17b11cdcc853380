SELECT r.* EXCLUDE (file_id, record_no, invalid_values, column_name, bad_text, file_name, scope_id,
                    landed_at, field_count, cost_date, reason),
       scope_id AS _source_scope, scope_name AS _source_scope_name,
       landed_at AT TIME ZONE 'UTC' AS _ingestion_timestamp,
       (landed_at AT TIME ZONE 'UTC')::DATE AS _ingestion_date, cost_date AS _cost_date
FROM typed_records r JOIN scope_names USING (scope_id)
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY cost_date, resource_id, meter_id, subscription_id, scope_id
                           ORDER BY file_id DESC, record_no DESC) = 1
