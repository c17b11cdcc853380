WITH applied AS (
    SELECT 'cost_data_' || window_start
               || CASE WHEN window_start = window_end THEN '' ELSE '_to_' || window_end END
               || '_' || translate(scope_name, '/\', '__') || '.csv' AS report_name,
           r.*, map(header, fields) AS field
    FROM (SELECT * FROM export_records WHERE is_full) r JOIN scope_names USING (scope_id)
), widths AS (
    SELECT report_name, count(DISTINCT name)::INT AS column_count
    FROM (SELECT report_name, unnest(header) AS name FROM applied) GROUP BY ALL
)
SELECT report_name, scope_id AS _source_scope, field['Date'] AS Date,
       field['ResourceId'] AS ResourceId, field['MeterId'] AS MeterId,
       field['SubscriptionId'] AS SubscriptionId, field['CostCenter'] AS CostCenter,
       field['Quantity'] AS Quantity, field['CostInBillingCurrency'] AS CostInBillingCurrency,
       field['Tags'] AS Tags, field['CostAllocationRuleName'] AS CostAllocationRuleName,
       list_count(fields)::INT AS filled_fields, column_count
FROM applied JOIN widths USING (report_name)
QUALIFY row_number() OVER (
    PARTITION BY report_name, scope_id, Date, ResourceId, MeterId, SubscriptionId
    ORDER BY file_id DESC, record_no DESC) = 1
