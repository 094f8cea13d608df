SELECT request_id, sql_text FROM ${guarded_requests}
