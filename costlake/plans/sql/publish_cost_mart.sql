WITH facts AS (
    SELECT usage_month, subscription_id, resource_id, meter_id, currency,
           count(*) AS charge_count, sum(amount)::DOUBLE AS total_cost
    FROM charges GROUP BY ALL
), subscriptions AS (
    SELECT subscription_id, subscription_name, group_id FROM cloud_subscriptions
    UNION ALL
    (SELECT DISTINCT ON (subscription_id) subscription_id, subscription_name, NULL
     FROM charges ANTI JOIN cloud_subscriptions USING (subscription_id)
     ORDER BY usage_date DESC NULLS LAST, line_id DESC)
), resources AS (
    SELECT DISTINCT ON (resource_id) resource_id, resource_name, resource_group, cost_center
    FROM charges ORDER BY usage_date DESC NULLS LAST, line_id DESC
), meters AS (
    SELECT meter_id, meter_category, meter_name, unit_of_measure FROM meter_catalog
    UNION ALL
    (SELECT DISTINCT ON (meter_id) meter_id, meter_category, meter_name, unit_of_measure
     FROM charges ANTI JOIN meter_catalog USING (meter_id)
     ORDER BY usage_date DESC NULLS LAST, line_id DESC)
)
SELECT * FROM facts
LEFT JOIN subscriptions USING (subscription_id)
LEFT JOIN resources USING (resource_id)
LEFT JOIN meters USING (meter_id)
