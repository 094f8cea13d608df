SELECT DISTINCT request_id, coalesce(json_valid(probe.body), false) AS is_json,
    CASE WHEN NOT is_json THEN true
        WHEN json_type(probe.body, '$.sql') = 'VARCHAR' THEN NOT regexp_matches(
            probe.body ->> '$.sql',
            'DROP|DELETE|INSERT|UPDATE|TRUNCATE|ALTER|EXEC|CREATE|GRANT|REVOKE', 'i')
        ELSE true END AS safe_select,
    is_json AND NOT regexp_matches(probe.body, 'Traceback|File "|raise |Exception')
        AS no_stack_trace
FROM sql_requests WHERE probe IS NOT NULL
