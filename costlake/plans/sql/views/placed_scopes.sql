-- Each run's distinct scopes as nodes: a resource group, a subscription or a management group.
SELECT DISTINCT run_id, scope_id,
       CASE WHEN len(p) = 2 AND p[1] = 'subscriptions' THEN ['s', p[2]]
            WHEN len(p) = 4 AND p[1] = 'subscriptions' AND p[3] = 'resourceGroups'
                THEN ['r', p[2], p[4]]
            WHEN len(p) = 4 AND p[1] = 'providers' AND p[3] = 'managementGroups'
                THEN ['g', p[4]] END AS node
FROM (SELECT *, string_split(trim(scope_id, '/'), '/') AS p FROM listed_scopes)
WHERE NOT list_contains(p, '') AND node IS NOT NULL
