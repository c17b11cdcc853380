SELECT run_id, scope_no, scope_id, scope_name FROM listed_scopes JOIN scope_names USING (scope_id)
