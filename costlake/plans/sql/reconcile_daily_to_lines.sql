SELECT coalesce(d.scope_id, l.scope_id) AS scope_id, coalesce(cost_date, usage_date) AS cost_date,
       coalesce(d.currency, l.currency) AS currency,
       CASE WHEN d.amount IS NOT NULL THEN coalesce(cost, 0) END AS reported_cost,
       l.amount::DOUBLE AS line_cost,
       CASE WHEN l.amount IS NULL THEN 'only_report' WHEN d.amount IS NULL THEN 'only_lines'
            WHEN abs(d.amount - l.amount) <= 0.01 THEN 'match' ELSE 'differs' END AS status
FROM latest_days d
FULL JOIN (SELECT scope_id, usage_date, currency, sum(amount) AS amount
           FROM current_lines WHERE usage_date IS NOT NULL GROUP BY ALL) l
    ON d.scope_id = l.scope_id AND cost_date = usage_date
   AND d.currency IS NOT DISTINCT FROM l.currency
