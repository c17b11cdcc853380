SELECT usage_month, currency,
       row_number() OVER (same_month ORDER BY amount DESC, resource_key)::INT AS cost_rank,
       resource_key, amount::DOUBLE AS total_cost,
       CASE WHEN sum(amount) OVER same_month > 0 THEN amount / sum(amount) OVER same_month END
           AS cost_share
FROM (SELECT usage_month, currency, sum(amount) AS amount,
             translate(resource_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                 AS resource_key
      FROM charges WHERE usage_date IS NOT NULL AND resource_id IS NOT NULL GROUP BY ALL)
WINDOW same_month AS (PARTITION BY usage_month, currency)
QUALIFY cost_rank <= 20
