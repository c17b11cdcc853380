SELECT line_id, subscription_id, resource_id, meter_id, quantity, cost_in_billing_currency,
       billing_currency_code, tags, _source_scope, _source_scope_name, _ingestion_timestamp,
       _ingestion_date, _cost_date
FROM stored_lines WHERE line_id IN (SELECT line_id FROM current_lines)
