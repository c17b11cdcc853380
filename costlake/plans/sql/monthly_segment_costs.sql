-- Monthly cost by all the dimensions that a change is explained with.
SELECT usage_month, currency, coalesce(subscription_id, '(none)') AS subscription,
       coalesce(service_name, '(none)') AS service, coalesce(resource_location, '(none)') AS region,
       coalesce(meter_id, '(none)') AS meter, coalesce(project, '(none)') AS tag,
       sum(amount) AS cost
FROM charges
LEFT JOIN (SELECT line_id, min(tag_value) AS project
           FROM line_tags WHERE tag_key = 'project' AND tag_value <> '' GROUP BY ALL)
    USING (line_id)
WHERE usage_date IS NOT NULL
GROUP BY ALL
