WITH used AS (
    SELECT coalesce(c.meter_sub_category, m.meter_sub_category) AS model_name,
           coalesce(c.meter_name, m.meter_name) AS meter_name,
           coalesce(c.unit_of_measure, m.unit_of_measure) AS unit,
           usage_month, currency, quantity, amount
    FROM charges c LEFT JOIN meter_catalog m USING (meter_id)
    WHERE charge_type = 'Usage' AND quantity IS NOT NULL
)
SELECT model_name, meter_name, usage_month, currency,
       fsum(quantity * regexp_extract(unit, '[0-9]+')::DOUBLE
            * CASE WHEN 'K' IN unit THEN 1e3 WHEN 'M' IN unit THEN 1e6 ELSE 1 END) AS token_count,
       sum(amount)::DOUBLE AS total_cost,
       CASE WHEN token_count > 0 THEN total_cost / token_count * 1e6 END AS cost_per_million
FROM used WHERE regexp_full_match(unit, '[0-9]+[KM]? Tokens')
GROUP BY model_name, meter_name, usage_month, currency
