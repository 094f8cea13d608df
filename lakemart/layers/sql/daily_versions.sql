-- The customer and employee versions that loading the feeds one day at a time gives.
WITH sales AS ${staged_sales}, mentions AS (
    SELECT 'customer' AS entity, customer_id AS member_id, customer_row_hash AS row_hash, *
    FROM sales
    UNION ALL
    SELECT 'employee', employee_id, employee_row_hash, * FROM sales WHERE employee_id IS NOT NULL
), states AS (
    SELECT * FROM mentions
    QUALIFY src_id = max(src_id) OVER (PARTITION BY entity, source_system, member_id, load_day)
), openings AS (
    SELECT *, if(lag(row_hash) OVER days IS NULL, DATE '1900-01-01', load_day) AS start_dt
    FROM states
    WINDOW days AS (PARTITION BY entity, source_system, member_id ORDER BY load_day)
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER days
)
SELECT entity, source_system, member_id, row_hash, customer_email, start_dt,
    lead(start_dt, 1, DATE '9999-12-31')
        OVER (PARTITION BY entity, source_system, member_id ORDER BY load_day) AS end_dt
FROM openings
