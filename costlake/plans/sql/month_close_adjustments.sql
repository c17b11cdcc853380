SELECT scope_id, usage_month, currency, coalesce(sum(closing), 0)::DOUBLE AS closing_cost,
       coalesce(sum(final) FILTER (closing IS NULL), 0)::DOUBLE AS late_cost,
       coalesce(sum(final - closing), 0)::DOUBLE AS restated_cost, sum(final)::DOUBLE AS final_cost
FROM (SELECT scope_id, usage_month, arg_max_null(currency, line_id) AS currency,
             arg_max(amount, line_id) AS final,
             arg_max(amount, line_id)
                 FILTER (delivered_utc < usage_month + INTERVAL '1 month 1 day') AS closing
      FROM priced_lines WHERE usage_date IS NOT NULL
      GROUP BY usage_month, usage_date, resource_id, meter_id, subscription_id, scope_id)
GROUP BY ALL
