WITH RECURSIVE reached AS (
    SELECT group_id, [group_id] AS seen, subscription_id, usage_month, currency, amount
    FROM charges LEFT JOIN cloud_subscriptions USING (subscription_id)
    UNION ALL
    SELECT parent_group_id, list_append(seen, parent_group_id), subscription_id, usage_month,
           currency, amount
    FROM reached JOIN management_groups USING (group_id)
    WHERE NOT list_contains(seen, parent_group_id)
)
SELECT group_id, usage_month, currency, sum(amount)::DOUBLE AS total_cost,
       sum(if(len(seen) = 1, amount, 0))::DOUBLE AS direct_cost,
       count(DISTINCT subscription_id) AS subscription_count
FROM reached GROUP BY ALL
