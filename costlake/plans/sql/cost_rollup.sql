SELECT (3 - grouping(subscription_id) - grouping(resource_group) - grouping(service_name))::INT
           AS rollup_level,
       currency, subscription_id, resource_group, service_name, sum(amount)::DOUBLE AS total_cost,
       count(*) AS charge_count, count(DISTINCT resource_id) AS resource_count
FROM charges GROUP BY currency, ROLLUP (subscription_id, resource_group, service_name)
