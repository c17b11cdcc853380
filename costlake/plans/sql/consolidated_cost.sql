SELECT subscription_id, usage_month, currency, count(*) FILTER (represents) AS charge_count,
       coalesce(sum(amount) FILTER (represents), 0)::DOUBLE AS total_cost,
       count(*) FILTER (NOT represents) AS copy_count,
       coalesce(sum(amount) FILTER (NOT represents), 0)::DOUBLE AS copy_cost
FROM (SELECT *, line_id IN (SELECT line_id FROM charges) AS represents FROM current_lines)
GROUP BY ALL
