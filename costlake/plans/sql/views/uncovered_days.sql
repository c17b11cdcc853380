-- Each day within a scope's requested span that no sound report covers, with an id for its gap.
WITH windows AS (
    SELECT * FROM report_verdicts WHERE window_start <= window_end
), missed AS (
    SELECT scope_id,
           unnest(generate_series(min(window_start), max(window_end), INTERVAL 1 DAY))::DATE AS day
    FROM windows GROUP BY scope_id
    EXCEPT
    SELECT scope_id, unnest(generate_series(window_start, window_end, INTERVAL 1 DAY))::DATE
    FROM windows WHERE sound
)
SELECT *, day - row_number() OVER (PARTITION BY scope_id ORDER BY day)::INT AS gap FROM missed
