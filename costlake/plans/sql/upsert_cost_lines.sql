SELECT * FROM stored_lines
QUALIFY row_number() OVER (
    PARTITION BY usage_date, resource_id, meter_id, subscription_id, _source_scope
    ORDER BY _ingestion_date >= '2025-03-01' DESC, line_id DESC) = 1
