SELECT subscription_id, usage_month, currency,
       sum(if(pricing_model = 'OnDemand', amount, 0))::DOUBLE AS on_demand_cost,
       sum(if(pricing_model = 'Reservation', amount, 0))::DOUBLE AS reservation_cost,
       sum(if(pricing_model = 'Spot', amount, 0))::DOUBLE AS spot_cost,
       sum(if(pricing_model IN ('OnDemand', 'Reservation', 'Spot'), 0, amount))::DOUBLE
           AS other_cost,
       CASE WHEN sum(amount) > 0 THEN reservation_cost / sum(amount) END AS reserved_share,
       count(DISTINCT reservation_id) AS reservation_count
FROM charges WHERE charge_type = 'Usage' GROUP BY subscription_id, usage_month, currency
