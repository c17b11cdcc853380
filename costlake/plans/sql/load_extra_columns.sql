SELECT scope_id AS _source_scope, cost_date AS _cost_date, Currency, PreTaxCost, UsageDate,
       stored._ingestion_timestamp,
       [pair[1] FOR pair IN extras] AS extra_names, [pair[2] FOR pair IN extras] AS extra_values
FROM (SELECT *, list_sort([[name, texts[list_position(names, name)]] FOR name IN names
                           IF texts[list_position(names, name)] IS NOT NULL AND name NOT IN (
                               'PreTaxCost', 'UsageDate', 'Currency', '_source_scope',
                               '_source_scope_name', '_ingestion_timestamp', '_ingestion_date',
                               '_cost_date')]) AS extras
      FROM sound_rows)
QUALIFY arrival = max(arrival) OVER (PARTITION BY scope_id, cost_date, Currency)
