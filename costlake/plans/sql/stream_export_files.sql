SELECT file_id,
       CASE WHEN NOT ends_with(file_name, '.csv') THEN 'ignored' WHEN good IS NULL THEN 'empty'
            WHEN good = 0 THEN 'rejected' WHEN bad > 0 THEN 'partial' ELSE 'loaded' END AS status,
       coalesce(good, 0) AS stored_rows, coalesce(bad, 0) AS rejected_rows, first_date, last_date
FROM export_files
LEFT JOIN (SELECT file_id, count(*) - count(reason) AS good, count(reason) AS bad,
                  min(cost_date) FILTER (reason IS NULL) AS first_date,
                  max(cost_date) FILTER (reason IS NULL) AS last_date
           FROM typed_records GROUP BY ALL) USING (file_id)
