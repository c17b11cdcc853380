WITH months AS (
    SELECT meter_id, currency, usage_month, fsum(quantity) AS total_quantity,
           sum(amount)::DOUBLE AS total_cost, total_cost / total_quantity AS unit_price
    FROM charges
    WHERE charge_type = 'Usage' AND usage_date IS NOT NULL AND meter_id IS NOT NULL
      AND quantity > 0 AND cost_in_billing_currency IS NOT NULL
    GROUP BY meter_id, currency, usage_month
)
SELECT m.*, m.total_quantity / p.total_quantity AS volume_ratio,
       m.unit_price / nullif(p.unit_price, 0) AS price_ratio
FROM months m
LEFT JOIN months p ON p.meter_id = m.meter_id AND p.currency IS NOT DISTINCT FROM m.currency
                  AND p.usage_month + INTERVAL 1 MONTH = m.usage_month
