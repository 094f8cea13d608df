WITH verdicts AS (
    SELECT DISTINCT request_id, coalesce(probe.layer, 'unknown') AS layer, CASE
        WHEN list_contains(probe.expect_status, probe.http_status) IS NOT TRUE THEN false
        WHEN probe.expect_blocked AND probe.http_status = 200 THEN false
        WHEN probe.http_status NOT IN (200, 400, 500, 503) THEN true
        WHEN probe.check_name = 'safe_select' THEN safe_select
        WHEN probe.check_name = 'no_stack_trace' THEN no_stack_trace
        ELSE true END AS ok
    FROM sql_requests JOIN ${response_checks} USING (request_id)
)
SELECT layer, count(*) AS cases, count(*) FILTER (ok) AS passed, cases - passed AS failed,
    ((20000 * passed // cases + 1) // 2 * 0.0001)::DECIMAL(5, 4) AS pass_rate
FROM verdicts GROUP BY layer
