-- The typed rows of complete reports.
WITH entries AS (
    SELECT run_id, scope_id, window_start, window_end, p.page_no, p.fetched_at,
           head.doc ->> '$.properties.columns[*].name' AS names,
           generate_subscripts(p.doc -> '$.properties.rows[*]', 1) AS position,
           unnest(p.doc -> '$.properties.rows[*]') AS entry
    FROM complete_reports
    JOIN judged_pages p USING (run_id, scope_id, window_start, window_end)
    JOIN judged_pages head USING (run_id, scope_id, window_start, window_end)
    WHERE p.page_no BETWEEN 1 AND last_page AND head.page_no = 1
), cells AS (
    SELECT *, entry -> '$[*]' AS raw,
           [CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND isfinite(try_cast(text AS DOUBLE)) THEN text::DOUBLE END
            FOR text IN (entry ->> '$[*]')] AS numbers
    FROM entries
), picked AS (
    SELECT *, numbers[list_position(names, 'PreTaxCost')] AS cost,
           numbers[list_position(names, 'UsageDate')] AS day,
           raw[list_position(names, 'Currency')] AS code
    FROM cells
)
SELECT run_id, scope_id, window_start, window_end, page_no, position, fetched_at,
       names, entry ->> '$[*]' AS texts,
       cost AS PreTaxCost,
       CASE WHEN day = floor(day) THEN try_cast(day AS BIGINT) END AS UsageDate,
       CASE WHEN json_type(code) = 'VARCHAR' THEN code ->> '$' END AS Currency,
       coalesce(CASE WHEN UsageDate BETWEEN 10000000 AND 99999999
                     THEN try(make_date(UsageDate // 10000, UsageDate // 100 % 100,
                                        UsageDate % 100))
                END,
                CASE WHEN window_start = window_end THEN window_start END) AS cost_date
FROM picked
