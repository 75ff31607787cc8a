SELECT request_id, run_date, files_found, status FROM checked_request
