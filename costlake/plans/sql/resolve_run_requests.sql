SELECT * FROM run_requests
