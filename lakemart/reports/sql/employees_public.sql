SELECT employee_id, employee_src_id, employee_firstname, employee_lastname, employee_title,
    employee_email, employee_phone_number, NULL::DECIMAL(12, 2) AS employee_salary,
    coalesce(b.store_branch_id, -1) AS store_branch_id,
    coalesce(store_branch_state, 'n. a.') AS store_branch_state,
    coalesce(store_branch_city, 'n. a.') AS store_branch_city,
    start_dt, end_dt, is_active, e.source_system, e.source_entity
FROM ce_employees_scd e LEFT JOIN ce_store_branches b ON b.store_branch_id = e.store_branch_id
WHERE is_active
