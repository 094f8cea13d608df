-- Quotients are worked out in whole numbers, halves away from zero.
WITH steps AS (SELECT *, status = 'SUCCESS' AS ok FROM ${timed_steps})
SELECT layer, procedure_name, count(*) AS total_runs, count(*) FILTER (ok) AS successful_runs,
    count(*) FILTER (status = 'FAILED') AS failed_runs,
    count(*) FILTER (status = 'STARTED') AS started_not_finished,
    ((2000 * successful_runs // total_runs + 1) // 2 * 0.1)::DECIMAL(4, 1) AS success_rate_pct,
    (sign(sum(duration_sec) FILTER (ok))
        * ((abs(200 * sum(duration_sec) FILTER (ok))::BIGINT // count(duration_sec) FILTER (ok) + 1)
        // 2) * 0.01)::DECIMAL(14, 2) AS avg_duration_sec,
    max(duration_sec) FILTER (ok) AS max_duration_sec,
    min(duration_sec) FILTER (ok) AS min_duration_sec,
    coalesce(sum(COLUMNS('^rows_.*')) FILTER (ok), 0)::BIGINT AS "total_\0",
    max(started_at) AS last_run_at, max(started_at) FILTER (ok) AS last_success_at,
    max(started_at) FILTER (status = 'FAILED') AS last_failure_at
FROM steps GROUP BY layer, procedure_name
