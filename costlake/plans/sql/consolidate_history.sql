WITH kept AS (
    SELECT * FROM (
        SELECT * FROM cost_lines
        UNION ALL BY NAME
        SELECT * REPLACE (cost_date AS usage_date) FROM typed_records WHERE reason IS NULL)
    QUALIFY row_number() OVER (
        PARTITION BY usage_date, resource_id, meter_id, subscription_id, scope_id
        ORDER BY line_id DESC NULLS LAST, file_id DESC, record_no DESC) = 1
)
SELECT scope_id, date_trunc('month', usage_date)::DATE AS usage_month,
       billing_currency_code AS currency, count(line_id) AS feed_rows, count(file_id) AS file_rows,
       coalesce(sum(cost_in_billing_currency::VARCHAR::DECIMAL(30, 10)), 0)::DOUBLE AS total_cost
FROM kept GROUP BY ALL
