SELECT line_id, scope_id AS _source_scope, usage_date AS _cost_date, subscription_id, resource_id,
       meter_id, quantity, cost_in_billing_currency, billing_currency_code
FROM cost_lines
WHERE usage_date BETWEEN '2025-02-24' AND '2025-03-02'
  AND scope_id IN (SELECT scope_id FROM listed_scopes)
