-- The id of a new version is open, and null here.
WITH versions AS ${customer_versions}, incoming AS (
    SELECT * FROM ${customer_states} QUALIFY src_id = max(src_id) OVER (PARTITION BY member)
)
SELECT id AS customer_id, unnest(member), unnest(state), start_dt, end_dt, is_active,
    row_hash AS customer_row_hash, action
FROM ${next_versions}
