-- Each record under the item columns, with its cost date and the reason it is bad, if it is.
WITH typed AS (
    SELECT file_id, record_no,
           any_value(text) FILTER (name = 'BillingAccountId') AS billing_account_id,
           any_value(text) FILTER (name = 'BillingAccountName') AS billing_account_name,
           any_value(as_date) FILTER (name = 'BillingPeriodStartDate') AS billing_period_start_date,
           any_value(as_date) FILTER (name = 'BillingPeriodEndDate') AS billing_period_end_date,
           any_value(text) FILTER (name = 'BillingProfileId') AS billing_profile_id,
           any_value(text) FILTER (name = 'BillingProfileName') AS billing_profile_name,
           any_value(text) FILTER (name = 'InvoiceSectionId') AS invoice_section_id,
           any_value(text) FILTER (name = 'InvoiceSectionName') AS invoice_section_name,
           any_value(text) FILTER (name = 'PartNumber') AS part_number,
           any_value(text) FILTER (name = 'ProductName') AS product_name,
           any_value(text) FILTER (name = 'MeterCategory') AS meter_category,
           any_value(text) FILTER (name = 'MeterSubCategory') AS meter_sub_category,
           any_value(text) FILTER (name = 'MeterName') AS meter_name,
           any_value(text) FILTER (name = 'MeterId') AS meter_id,
           any_value(text) FILTER (name = 'MeterRegion') AS meter_region,
           any_value(text) FILTER (name = 'ResourceLocation') AS resource_location,
           any_value(text) FILTER (name = 'ResourceGroup') AS resource_group,
           any_value(text) FILTER (name = 'ResourceId') AS resource_id,
           any_value(text) FILTER (name = 'ResourceName') AS resource_name,
           any_value(text) FILTER (name = 'ServiceName') AS service_name,
           any_value(text) FILTER (name = 'ServiceTier') AS service_tier,
           any_value(text) FILTER (name = 'SubscriptionId') AS subscription_id,
           any_value(text) FILTER (name = 'SubscriptionName') AS subscription_name,
           any_value(text) FILTER (name = 'CostCenter') AS cost_center,
           any_value(text) FILTER (name = 'UnitOfMeasure') AS unit_of_measure,
           any_value(as_number) FILTER (name = 'Quantity') AS quantity,
           any_value(as_number) FILTER (name = 'EffectivePrice') AS effective_price,
           any_value(as_number) FILTER (name = 'CostInBillingCurrency') AS cost_in_billing_currency,
           any_value(text) FILTER (name = 'BillingCurrencyCode') AS billing_currency_code,
           any_value(text) FILTER (name = 'PricingModel') AS pricing_model,
           any_value(text) FILTER (name = 'ChargeType') AS charge_type,
           any_value(text) FILTER (name = 'Frequency') AS frequency,
           any_value(text) FILTER (name = 'PublisherType') AS publisher_type,
           any_value(text) FILTER (name = 'PublisherName') AS publisher_name,
           any_value(text) FILTER (name = 'ReservationId') AS reservation_id,
           any_value(text) FILTER (name = 'ReservationName') AS reservation_name,
           any_value(text) FILTER (name = 'Tags') AS tags,
           any_value(as_date) FILTER (name = 'Date') AS usage_date,
           any_value(text) FILTER (name = 'CostAllocationRuleName') AS cost_allocation_rule_name,
           any_value(text) FILTER (name = 'benefitId') AS benefit_id,
           any_value(text) FILTER (name = 'benefitName') AS benefit_name,
           count(*) FILTER (invalid)::INT AS invalid_values,
           arg_min(name, place) FILTER (invalid AND is_full) AS column_name,
           arg_min(text, place) FILTER (invalid AND is_full) AS bad_text
    FROM export_cells GROUP BY ALL
)
SELECT typed.*, file_name, scope_id, landed_at, len(fields)::INT AS field_count,
       coalesce(usage_date, CASE WHEN window_start = window_end THEN window_start END) AS cost_date,
       CASE WHEN NOT is_full THEN 'field_count' WHEN invalid_values > 0 THEN 'bad_value'
            WHEN cost_date IS NULL THEN 'no_cost_date' END AS reason
FROM typed JOIN export_records USING (file_id, record_no)
