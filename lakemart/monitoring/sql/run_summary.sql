WITH steps AS (SELECT *, status = 'SUCCESS' AS ok FROM ${timed_steps}), runs AS (
    SELECT run_id, job_name, run_status, run_start, run_end,
        round(date_diff('microsecond', run_start, run_end) * 0.000001, 2)::DECIMAL(14, 2)
            AS run_duration_sec,
        etl_run.run_by, count(log_id) AS procedures_called, count(*) FILTER (ok) AS procedures_ok,
        count(*) FILTER (status = 'FAILED') AS procedures_failed,
        count(*) FILTER (status = 'STARTED') AS procedures_still_running,
        coalesce(sum(COLUMNS('^rows_(inserted|updated)')) FILTER (ok), 0)::BIGINT AS "total_\0",
        first(procedure_name ORDER BY duration_sec DESC NULLS LAST, log_id) FILTER (ok)
            AS slowest_procedure
    FROM etl_run LEFT JOIN steps USING (run_id) GROUP BY ALL
)
SELECT *, CASE WHEN run_duration_sec > 0 THEN sign(total_rows_inserted)
    * ((200 * abs(total_rows_inserted) // (100 * run_duration_sec)::BIGINT + 1) // 2)
    END AS rows_per_sec
FROM runs
