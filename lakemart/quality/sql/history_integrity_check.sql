WITH neighbours AS (
    SELECT *, lag(end_dt) OVER (
        PARTITION BY entity, member_src_id, source_system, source_entity
        ORDER BY start_dt, end_dt) AS earlier_end
    FROM ${all_versions}
)
SELECT entity, member_src_id, source_system, source_entity, count(*) AS versions,
    count(*) FILTER (is_active) AS active_versions,
    count(*) FILTER (earlier_end < start_dt) AS gap_count,
    count(*) FILTER (earlier_end > start_dt) AS overlap_count,
    min(start_dt) <> DATE '1900-01-01'
        OR last(end_dt ORDER BY start_dt, end_dt) <> DATE '9999-12-31'
        OR bool_or(end_dt <= start_dt) AS bad_bounds
FROM neighbours GROUP BY ALL
HAVING active_versions <> 1 OR gap_count > 0 OR overlap_count > 0 OR bad_bounds
