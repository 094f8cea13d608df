-- The id of a new version is open, and null here.
WITH versions AS (
    SELECT employee_id AS id,
        struct_pack(employee_src_id, e.source_system, e.source_entity) AS member,
        struct_pack(store_branch_src_id := coalesce(store_branch_src_id, 'n. a.'),
            employee_firstname, employee_lastname, employee_title, employee_email,
            employee_phone_number, employee_salary) AS state,
        employee_row_hash AS row_hash, start_dt, end_dt, is_active
    FROM ce_employees_scd e
    LEFT JOIN ce_store_branches b
        ON b.store_branch_id = e.store_branch_id AND b.store_branch_id <> -1
), incoming AS (
    SELECT struct_pack(employee_src_id := employee_id, source_system, source_entity) AS member,
        struct_pack(store_branch_src_id := coalesce(store_branch_id, 'n. a.'),
            employee_firstname := coalesce(employee_firstname, 'n. a.'),
            employee_lastname := coalesce(employee_lastname, 'n. a.'),
            employee_title, employee_email, employee_phone_number, employee_salary) AS state,
        employee_row_hash AS row_hash
    FROM ${ranked_sales} WHERE last_of_employee
)
SELECT id AS employee_id, unnest(member), unnest(state), start_dt, end_dt, is_active,
    row_hash AS employee_row_hash, action
FROM ${next_versions}
