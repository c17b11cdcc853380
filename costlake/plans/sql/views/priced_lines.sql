-- Every delivered line with its exact amount.
SELECT *, coalesce(cost_in_billing_currency::VARCHAR::DECIMAL(30, 10), 0) AS amount,
       billing_currency_code AS currency, date_trunc('month', usage_date)::DATE AS usage_month,
       delivered_at AT TIME ZONE 'UTC' AS delivered_utc
FROM cost_lines
