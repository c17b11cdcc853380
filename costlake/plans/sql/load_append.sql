SELECT unnest(stored) FROM sound_rows JOIN run_requests USING (run_id) WHERE write_mode = 'append'
