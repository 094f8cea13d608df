-- The step log with each call's duration.
SELECT *, round(date_diff('microsecond', started_at, finished_at) * 0.000001, 2)::DECIMAL(14, 2)
    AS duration_sec
FROM etl_log
