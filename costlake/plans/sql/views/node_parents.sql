-- The node directly above each node.
SELECT node, ['s', node[2]] AS parent FROM placed_scopes WHERE node[1] = 'r'
UNION SELECT ['r', subscription_id, resource_group], ['s', subscription_id] FROM cost_lines
UNION SELECT ['s', subscription_id], ['g', group_id] FROM cloud_subscriptions
      WHERE group_id IS NOT NULL
UNION SELECT ['g', group_id], ['g', parent_group_id] FROM management_groups
      WHERE parent_group_id IS NOT NULL
