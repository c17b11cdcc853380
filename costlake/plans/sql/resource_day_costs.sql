-- The values whose quantiles are estimated.
SELECT service_name, currency, sum(amount) AS cost
FROM charges WHERE usage_date IS NOT NULL AND resource_id IS NOT NULL
GROUP BY service_name, currency, resource_id, usage_date
