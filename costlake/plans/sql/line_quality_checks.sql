SELECT line_id, rule_name, scope_id
FROM (UNPIVOT (
    SELECT line_id, scope_id,
           usage_date IS NULL OR resource_id IS NULL OR meter_id IS NULL
               OR subscription_id IS NULL AS missing_key,
           cost_in_billing_currency IS NULL OR billing_currency_code IS NULL AS missing_amount,
           abs(cost_in_billing_currency - quantity * effective_price) > 0.01 AS cost_mismatch,
           usage_date < billing_period_start_date
               OR usage_date > billing_period_end_date AS outside_period,
           meter_id IS NOT NULL
               AND meter_id NOT IN (SELECT meter_id FROM meter_catalog) AS unknown_meter,
           subscription_id IS NOT NULL AND subscription_id NOT IN (
               SELECT subscription_id FROM cloud_subscriptions) AS unknown_subscription,
           pricing_model NOT IN ('OnDemand', 'Reservation', 'Spot')
               OR charge_type NOT IN ('Usage', 'Purchase', 'Refund')
               OR frequency NOT IN ('UsageBased', 'OneTime', 'Recurring') AS unknown_kind,
           tags <> '' AND try(json_type(tags)) IS DISTINCT FROM 'OBJECT' AS bad_tags
    FROM cost_lines
) ON COLUMNS(* EXCLUDE (line_id, scope_id)) INTO NAME rule_name VALUE broken)
WHERE broken
