SELECT run_id, scope_id, window_start, window_end,
       row_number() OVER (PARTITION BY run_id, scope_id, window_start, window_end
                          ORDER BY page_no, position) AS row_no,
       page_no, PreTaxCost, UsageDate, Currency
FROM daily_rows
