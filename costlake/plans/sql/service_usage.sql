-- The costs that a subscription's profile is made of.
SELECT subscription_id, currency, service_name, sum(amount)::DOUBLE AS cost
FROM charges
WHERE charge_type = 'Usage' AND cost_in_billing_currency > 0 AND subscription_id IS NOT NULL
  AND currency IS NOT NULL AND service_name IS NOT NULL
GROUP BY ALL
