SELECT subscription_id, currency, sum(amount)::DOUBLE AS total_cost,
       sum(if('project' IN keys, 0, amount))::DOUBLE AS no_project_cost,
       sum(if('environment' IN keys, 0, amount))::DOUBLE AS no_environment_cost,
       sum(if('team' IN keys, 0, amount))::DOUBLE AS no_team_cost,
       sum(if(list_has_all(keys, ['project', 'environment', 'team']), amount, 0))::DOUBLE
           AS fully_tagged_cost,
       CASE WHEN total_cost > 0 THEN fully_tagged_cost / total_cost END AS tagged_share
FROM charges
LEFT JOIN (SELECT line_id, list(tag_key) AS keys FROM line_tags WHERE tag_value <> '' GROUP BY ALL)
    USING (line_id)
GROUP BY subscription_id, currency
