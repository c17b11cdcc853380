SELECT billing_account_id, billing_profile_id, invoice_section_id, billing_period_start_date,
       currency,
       sum(if(charge_type = 'Usage', amount, 0))::DOUBLE AS usage_cost,
       sum(if(charge_type = 'Purchase', amount, 0))::DOUBLE AS purchase_cost,
       sum(if(charge_type = 'Refund', amount, 0))::DOUBLE AS refund_cost,
       sum(if(charge_type IN ('Usage', 'Purchase', 'Refund'), 0, amount))::DOUBLE AS other_cost,
       sum(amount)::DOUBLE AS net_cost,
       sum(if(publisher_type = 'Marketplace', amount, 0))::DOUBLE AS marketplace_cost
FROM charges GROUP BY ALL
