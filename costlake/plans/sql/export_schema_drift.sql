WITH present AS (
    SELECT file_id, name,
           CASE count(text) WHEN 0 THEN 'empty'
                WHEN count(*) FILTER (regexp_full_match(text, '[+-]?[0-9]+')) THEN 'integer'
                WHEN count(as_number) THEN 'double' WHEN count(as_date) THEN 'date'
                ELSE 'string' END AS inferred_type
    FROM export_cells WHERE is_full GROUP BY ALL
), absent AS (
    SELECT file_id, unnest((SELECT list(name) FROM declared_columns)) AS name
    FROM (SELECT DISTINCT file_id FROM present)
    EXCEPT SELECT file_id, name FROM present
)
SELECT name AS column_name, inferred_type, declared_type, count(*) AS file_count,
       min(file_id) AS first_file_id, max(file_id) AS last_file_id
FROM (SELECT * FROM present UNION ALL SELECT *, 'absent' FROM absent)
LEFT JOIN declared_columns USING (name)
GROUP BY ALL
