WITH RECURSIVE nodes AS (
    SELECT scope_id,
           CASE WHEN list_contains(p, '') THEN ['o', scope_id]
                WHEN len(p) = 2 AND p[1] = 'subscriptions' THEN ['s', p[2]]
                WHEN len(p) = 4 AND p[1] = 'subscriptions' AND p[3] = 'resourceGroups'
                    THEN ['r', p[2], translate(p[4], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                               'abcdefghijklmnopqrstuvwxyz')]
                WHEN len(p) = 4 AND p[1] = 'providers' AND p[3] = 'managementGroups'
                    THEN ['g', p[4]]
                ELSE ['o', scope_id] END AS node
    FROM (SELECT scope_id, string_split(trim(scope_id, '/'), '/') AS p
          FROM (SELECT scope_id FROM cost_lines UNION SELECT scope_id FROM listed_scopes))
), starts AS (
    SELECT max(line_id) OVER (PARTITION BY usage_date, resource_id, meter_id, subscription_id)
               AS line_id, node
    FROM cost_lines JOIN nodes USING (scope_id)
    UNION
    SELECT line_id, ['r', subscription_id, translate(resource_group, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                     'abcdefghijklmnopqrstuvwxyz')]
    FROM charges
), parents AS (
    SELECT * FROM node_parents UNION SELECT node, ['s', node[2]] FROM starts WHERE node[1] = 'r'
), climb AS (
    SELECT * FROM starts UNION SELECT line_id, parent FROM climb JOIN parents USING (node)
)
SELECT listed.scope_id, usage_date, currency, sum(amount)::DOUBLE AS total_cost,
       count(*) AS charge_count
FROM climb JOIN charges USING (line_id)
JOIN (SELECT * FROM nodes WHERE scope_id IN (SELECT scope_id FROM listed_scopes)) listed USING (node)
GROUP BY ALL
