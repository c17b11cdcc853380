SELECT subscription_id, usage_month, currency, center AS cost_center, direct::DOUBLE AS direct_cost,
       CASE WHEN base IS NULL THEN direct WHEN center IS NULL THEN 0
            WHEN direct > 0 THEN direct + coalesce(unassigned, 0) * (direct / base)
            ELSE direct END AS charged_cost
FROM (SELECT *, sum(direct) FILTER (center IS NOT NULL AND direct > 0) OVER pool AS base,
             sum(direct) FILTER (center IS NULL) OVER pool AS unassigned
      FROM (SELECT subscription_id, usage_month, currency, nullif(cost_center, '') AS center,
                   sum(amount) AS direct
            FROM charges GROUP BY ALL)
      WINDOW pool AS (PARTITION BY subscription_id, usage_month, currency))
