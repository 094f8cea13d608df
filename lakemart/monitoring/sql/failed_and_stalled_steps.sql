WITH aged AS (
    SELECT *, status = 'FAILED' AS failed,
        date_diff('microsecond', started_at, TIMESTAMP '2025-01-01') * 0.000001 AS age
    FROM ${timed_steps}
)
SELECT log_id, run_id, procedure_name, layer, if(failed, 'FAILED', 'STALLED') AS issue_type,
    started_at, if(failed, finished_at, NULL) AS finished_at,
    if(failed, duration_sec, round(age, 2))::DECIMAL(14, 2) AS duration_sec,
    if(failed, error_message, 'Procedure started but no SUCCESS/FAILED after 30+ minutes')
        AS error_message
FROM aged WHERE failed OR (status = 'STARTED' AND age > 1800)
