SELECT scope_id, line_kind, count(*) FILTER (late <= 1) AS within_1,
       count(*) FILTER (late BETWEEN 2 AND 7) AS within_7,
       count(*) FILTER (late BETWEEN 8 AND 30) AS within_30,
       count(*) FILTER (late > 30) AS beyond_30, max(late)::INT AS max_lag
FROM (SELECT scope_id, delivered_utc::DATE - usage_date AS late,
             CASE WHEN row_number() OVER same_key = 1 THEN 'first'
                  WHEN cost_in_billing_currency
                      IS DISTINCT FROM lag(cost_in_billing_currency) OVER same_key THEN 'restated'
                  ELSE 'repeated' END AS line_kind
      FROM priced_lines WHERE usage_date IS NOT NULL
      WINDOW same_key AS (PARTITION BY usage_date, resource_id, meter_id, subscription_id, scope_id
                          ORDER BY line_id))
GROUP BY ALL
