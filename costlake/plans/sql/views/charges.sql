-- The last line of each charge, across scopes.
SELECT * FROM priced_lines
QUALIFY line_id = max(line_id) OVER (
    PARTITION BY usage_date, resource_id, meter_id, subscription_id)
