SELECT procedure_name, log_id, layer, status, started_at, finished_at, duration_sec, rows_inserted,
    rows_updated, rows_skipped, error_message, run_by
FROM ${timed_steps}
QUALIFY row_number() OVER (PARTITION BY procedure_name ORDER BY started_at DESC, log_id DESC) = 1
