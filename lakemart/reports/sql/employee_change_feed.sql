SELECT employee_id, employee_src_id, source_system, start_dt AS changed_on,
    lag(employee_title) OVER w AS old_title, employee_title AS new_title,
    (employee_salary - lag(employee_salary) OVER w)::DECIMAL(18, 2) AS salary_change,
    lag(employee_title) OVER w IS DISTINCT FROM employee_title AS title_changed,
    lag(store_branch_id) OVER w IS DISTINCT FROM store_branch_id AS branch_changed,
    lag([employee_email, employee_phone_number]) OVER w
        IS DISTINCT FROM [employee_email, employee_phone_number] AS contact_changed
FROM ce_employees_scd
WINDOW w AS (
    PARTITION BY employee_src_id, source_system, source_entity ORDER BY start_dt, employee_id)
QUALIFY row_number() OVER w > 1
