SELECT *, window_start || CASE WHEN window_start = window_end THEN '' ELSE '_to_' || window_end END
              AS window_label
FROM work_items
