WITH named AS (
    SELECT 'cost_data_' || window_start
               || CASE WHEN window_start = window_end THEN '' ELSE '_to_' || window_end END
               || '_' || translate(scope_name, '/\', '__') || '.csv' AS report_name,
           unnest(stored), arrival
    FROM sound_rows JOIN run_requests USING (run_id) WHERE sink = 'csv'
)
SELECT * EXCLUDE (arrival) REPLACE (nullif(Currency, '') AS Currency,
                                    nullif(_source_scope, '') AS _source_scope,
                                    nullif(_source_scope_name, '') AS _source_scope_name)
FROM named
QUALIFY arrival = max(arrival) OVER (
    PARTITION BY report_name, _source_scope, _cost_date, nullif(Currency, ''))
