SELECT file_id, record_no, file_name, reason, column_name, bad_text, field_count
FROM typed_records WHERE reason IS NOT NULL
