-- The entries of each run's scope setting.
SELECT run_id, generate_subscripts(entries, 1)::INT AS scope_no, unnest(entries) AS scope_id
FROM (SELECT run_id,
             [entry FOR entry IN
                 [regexp_replace(raw, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
                  FOR raw IN string_split(scopes, ',')]
              IF entry <> ''] AS entries
      FROM load_runs WHERE NOT starts_with(scopes, 'your-'))
