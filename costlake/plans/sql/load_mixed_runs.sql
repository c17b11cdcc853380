-- A stored row begins as an append, or as a merge that found its key absent. It ends up holding
-- the key's last merge if that came later.
SELECT unnest(CASE WHEN last_merge >= arrival THEN merged ELSE stored END)
FROM (SELECT *, min(arrival) OVER same_key AS first_arrival,
             max(arrival) FILTER (write_mode = 'merge') OVER same_key AS last_merge,
             arg_max(stored, arrival) FILTER (write_mode = 'merge') OVER same_key AS merged
      FROM requested_rows WHERE sink = 'table'
      WINDOW same_key AS (PARTITION BY scope_id, cost_date, Currency))
WHERE write_mode = 'append' OR arrival = first_arrival
