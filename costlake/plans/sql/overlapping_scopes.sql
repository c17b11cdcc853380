WITH RECURSIVE climb AS (
    SELECT run_id, scope_id, node, [node] AS seen FROM placed_scopes
    UNION ALL
    SELECT run_id, scope_id, parent, list_append(seen, parent)
    FROM climb JOIN node_parents USING (node) WHERE NOT list_contains(seen, parent)
)
SELECT run_id, placed.scope_id AS outer_scope, climb.scope_id AS inner_scope,
       (len(seen) - 1)::INT AS hop_count
FROM climb JOIN placed_scopes placed USING (run_id, node)
WHERE len(seen) > 1 OR placed.scope_id < climb.scope_id
