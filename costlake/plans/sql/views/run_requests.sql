-- What each run asks for.
SELECT run_id,
       CASE WHEN arg_lifetime THEN 'lifetime'
            WHEN coalesce(arg_start, arg_end) IS NOT NULL THEN 'range'
            WHEN arg_days IS NOT NULL THEN 'backfill'
            WHEN arg_date IS NOT NULL THEN 'date' ELSE 'yesterday' END AS run_mode,
       CASE WHEN NOT has_scopes THEN 'no_scopes'
            WHEN run_mode = 'range' AND (arg_start IS NULL OR arg_end IS NULL) THEN 'half_range'
            WHEN run_mode = 'range' AND arg_start > arg_end THEN 'reversed_range'
            WHEN run_mode = 'backfill' AND arg_days < 1 THEN 'bad_days' END AS problem,
       CASE WHEN problem IS NULL THEN
           CASE run_mode WHEN 'lifetime' THEN (today - INTERVAL 13 MONTH)::DATE
                WHEN 'range' THEN arg_start WHEN 'backfill' THEN today - arg_days
                WHEN 'date' THEN arg_date ELSE today - 1 END END AS first_day,
       CASE WHEN problem IS NULL THEN
           CASE run_mode WHEN 'lifetime' THEN today WHEN 'range' THEN arg_end
                WHEN 'date' THEN arg_date ELSE today - 1 END END AS last_day,
       CASE WHEN lower(storage_mode) = 'delta' THEN 'table' ELSE 'csv' END AS sink,
       CASE WHEN sink = 'table' AND no_merge THEN 'append' ELSE 'merge' END AS write_mode
FROM (SELECT *, (started_at AT TIME ZONE 'UTC')::DATE AS today,
             run_id IN (SELECT run_id FROM listed_scopes) AS has_scopes
      FROM load_runs)
