-- The versions of customers and employees in one list.
SELECT 'customer' AS entity, customer_id AS id, customer_src_id AS member_src_id, source_system,
    source_entity, start_dt, end_dt, is_active
FROM ce_customers_scd
UNION ALL
SELECT 'employee', employee_id, employee_src_id, source_system, source_entity, start_dt, end_dt,
    is_active
FROM ce_employees_scd
