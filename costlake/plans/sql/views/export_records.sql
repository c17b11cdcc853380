-- The records of the CSV files as lists of text, with empty fields as null.
WITH lines AS (
    SELECT * EXCLUDE (content, found), generate_subscripts(found, 1) - 1 AS record_no,
           unnest(found) AS line
    FROM (SELECT *, regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''),
                                       '(?:"[^"]*"|[^"\r\n])+') AS found
          FROM export_files WHERE ends_with(file_name, '.csv'))
), split AS (
    SELECT * EXCLUDE (line),
           [nullif(CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-3], '""', '"')
                        ELSE raw[:-2] END, '')
            FOR raw IN regexp_extract_all(line || ',', '(?:"[^"]*"|[^",])*,')] AS fields
    FROM lines
)
SELECT r.*, head.fields AS header, len(r.fields) = len(head.fields) AS is_full
FROM split r JOIN split head USING (file_id)
WHERE head.record_no = 0 AND r.record_no > 0
