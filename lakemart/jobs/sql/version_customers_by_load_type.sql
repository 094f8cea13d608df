WITH states AS ${customer_states}, after_initial AS (
    WITH versions AS ${customer_versions}, incoming AS (
        SELECT * FROM states WHERE load_type = 'INITIAL'
        QUALIFY src_id = max(src_id) OVER (PARTITION BY member)
    )
    SELECT * FROM ${next_versions}
), after_both AS (
    WITH versions AS (SELECT * EXCLUDE (action) FROM after_initial), incoming AS (
        SELECT * FROM states WHERE load_type <> 'INITIAL'
        QUALIFY src_id = max(src_id) OVER (PARTITION BY member)
    )
    SELECT * FROM ${next_versions}
)
SELECT unnest(member), start_dt, end_dt, is_active, state.customer_email,
    row_hash AS customer_row_hash
FROM after_both
