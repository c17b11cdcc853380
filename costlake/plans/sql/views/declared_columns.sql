-- The header spelling and type of each item column.
SELECT name,
       CASE WHEN ends_with(name, 'Date') THEN 'date'
            WHEN name IN ('Quantity', 'EffectivePrice', 'CostInBillingCurrency') THEN 'double'
            ELSE 'string' END AS declared_type
FROM unnest([
    'BillingAccountId', 'BillingAccountName', 'BillingPeriodStartDate', 'BillingPeriodEndDate',
    'BillingProfileId', 'BillingProfileName', 'InvoiceSectionId', 'InvoiceSectionName',
    'PartNumber', 'ProductName', 'MeterCategory', 'MeterSubCategory', 'MeterName', 'MeterId',
    'MeterRegion', 'ResourceLocation', 'ResourceGroup', 'ResourceId', 'ResourceName', 'ServiceName',
    'ServiceTier', 'SubscriptionId', 'SubscriptionName', 'CostCenter', 'UnitOfMeasure', 'Quantity',
    'EffectivePrice', 'CostInBillingCurrency', 'BillingCurrencyCode', 'PricingModel', 'ChargeType',
    'Frequency', 'PublisherType', 'PublisherName', 'ReservationId', 'ReservationName', 'Tags',
    'Date', 'CostAllocationRuleName', 'benefitId', 'benefitName'
]) AS declared(name)
