-- The short name of every scope that occurs anywhere.
SELECT scope_id,
       coalesce('subscription-' || left(parts[list_position(parts, 'subscriptions') + 1], 8),
                'mg-' || parts[list_position(parts, 'managementGroups') + 1],
                nullif(parts[-1], ''), left(scope_id, 20)) AS scope_name
FROM (SELECT scope_id, string_split(scope_id, '/') AS parts
      FROM (SELECT scope_id FROM cost_lines UNION SELECT scope_id FROM response_pages
            UNION SELECT scope_id FROM export_files UNION SELECT scope_id FROM listed_scopes))
