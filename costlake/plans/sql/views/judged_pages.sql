-- Each page once, with its outcome.
SELECT *,
       CASE WHEN fetch_error IS NOT NULL THEN 'error'
            WHEN json_type(doc, '$.properties') IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN page_no = 1 AND json_type(doc, '$.properties.columns') IS DISTINCT FROM 'ARRAY'
                THEN 'unreadable'
            WHEN (doc ->> '$.properties.nextLink') <> '' THEN 'more' ELSE 'last' END AS outcome
FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS doc FROM response_pages)
