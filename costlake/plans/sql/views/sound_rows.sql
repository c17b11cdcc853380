-- The rows of sound reports: as they are stored, and numbered in order of arrival.
SELECT d.*, scope_name,
       row_number() OVER (ORDER BY run_id, window_start, window_end, page_no, position) AS arrival,
       {'PreTaxCost': PreTaxCost, 'UsageDate': UsageDate, 'Currency': Currency,
        '_source_scope': scope_id, '_source_scope_name': scope_name,
        '_ingestion_timestamp': fetched_at AT TIME ZONE 'UTC',
        '_ingestion_date': (fetched_at AT TIME ZONE 'UTC')::DATE, '_cost_date': cost_date} AS stored
FROM daily_rows d
JOIN report_verdicts USING (run_id, scope_id, window_start, window_end)
JOIN scope_names USING (scope_id)
WHERE sound
