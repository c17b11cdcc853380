-- The daily cost table once every sound report has been upserted.
SELECT unnest(stored) FROM latest_days
