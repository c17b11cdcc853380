SELECT * EXCLUDE (column_name, bad_text, file_name, scope_id, landed_at, field_count, cost_date,
                  reason)
FROM typed_records
