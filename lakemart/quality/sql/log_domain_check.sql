SELECT 'etl_run.run_status' AS column_name, run_status AS found_value, count(*) AS row_count,
    run_status IN ('RUNNING', 'SUCCESS', 'FAILED') AS is_allowed
FROM etl_run GROUP BY run_status
UNION ALL
SELECT 'etl_log.status', status, count(*), status IN ('STARTED', 'SUCCESS', 'FAILED')
FROM etl_log GROUP BY status
UNION ALL
SELECT 'etl_log.layer', layer, count(*), layer IN ('SA', 'STG_CLN', 'BL_3NF', 'BL_DM', 'BL_CN')
FROM etl_log GROUP BY layer
