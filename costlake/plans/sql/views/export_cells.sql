-- One row per record and header column, read both as a number and as a date.
SELECT *,
       CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(text AS DOUBLE)) THEN text::DOUBLE END AS as_number,
       CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001'
            THEN try_cast(text AS DATE) END AS as_date,
       text IS NOT NULL AND CASE declared_type WHEN 'double' THEN as_number IS NULL
                                 WHEN 'date' THEN as_date IS NULL ELSE false END AS invalid
FROM (SELECT file_id, record_no, is_full, place, header[place] AS name, fields[place] AS text
      FROM (SELECT *, generate_subscripts(header, 1) AS place FROM export_records))
LEFT JOIN declared_columns USING (name)
