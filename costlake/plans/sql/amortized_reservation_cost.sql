WITH latest AS (
    SELECT * FROM priced_lines
    QUALIFY line_id = max(line_id) OVER (
        PARTITION BY usage_date, resource_id, meter_id, subscription_id,
                     CASE WHEN resource_id IS NULL OR charge_type IN ('Purchase', 'Refund')
                          THEN reservation_id END)
), weighed AS (
    SELECT *, CASE WHEN NOT is_usage THEN 0 WHEN amount > 0 THEN amount
                   ELSE units * coalesce(sum(amount) FILTER (is_usage AND amount > 0) OVER pool
                       / nullif(sum(units) FILTER (is_usage AND amount > 0) OVER pool, 0), 1)
              END AS weight
    FROM (SELECT *, charge_type = 'Usage' AS is_usage,
                 greatest(quantity::VARCHAR::DECIMAL(30, 10), 0) AS units
          FROM latest
          WHERE reservation_id IS NOT NULL AND charge_type IN ('Usage', 'Purchase', 'Refund'))
    WINDOW pool AS (PARTITION BY reservation_id, usage_month, currency)
), users AS (
    SELECT reservation_id, usage_month, currency, subscription_id, resource_group,
           sum(if(is_usage, amount, 0)) AS used, sum(if(is_usage, 0, amount)) AS fees,
           sum(weight) AS weight
    FROM weighed GROUP BY ALL
)
SELECT * EXCLUDE (used, fees, weight), used::DOUBLE AS usage_cost, fees::DOUBLE AS billed_fees,
       CASE WHEN sum(weight) OVER month = 0 THEN fees
            ELSE sum(fees) OVER month * (weight / sum(weight) OVER month) END AS amortized_fees,
       sum(weight) OVER month = 0 AS is_unused
FROM users
WINDOW month AS (PARTITION BY reservation_id, usage_month, currency)
