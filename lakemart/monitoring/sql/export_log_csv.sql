SELECT log_id, array_to_string([
    if(regexp_matches(field, '[,"\n]'), '"' || replace(field, '"', '""') || '"',
        coalesce(field, ''))
    FOR field IN [log_id::TEXT, run_id::TEXT, procedure_name, status, rows_inserted::TEXT,
        error_message]
], ',') AS csv_record
FROM etl_log
