-- Tries 0 and each day's demand as the commitment, since the total bends only there.
WITH demand AS (
    SELECT [subscription_id, meter_id, currency] AS meter, greatest(sum(amount), 0) AS amount,
           (max(usage_date) OVER () - min(usage_date) OVER () + 1)::INT AS period
    FROM charges
    WHERE usage_date IS NOT NULL AND charge_type = 'Usage' AND pricing_model = 'OnDemand'
    GROUP BY meter, usage_date
), tried AS (
    SELECT meter, level, sum(amount) AS on_demand,
           0.65 * level * period + sum(greatest(amount - level, 0)) AS committed,
           if(level = 0, 0, period - count(*) FILTER (amount >= level)) AS underused
    FROM demand
    JOIN (SELECT meter, amount AS level FROM demand UNION SELECT meter, 0 FROM demand) USING (meter)
    GROUP BY meter, level, period
)
SELECT meter[1] AS subscription_id, meter[2] AS meter_id, meter[3] AS currency,
       on_demand::DOUBLE AS on_demand_cost, level::DOUBLE AS daily_commitment,
       committed::DOUBLE AS committed_cost, underused::INT AS underused_days
FROM tried QUALIFY row_number() OVER (PARTITION BY meter ORDER BY committed, level) = 1
