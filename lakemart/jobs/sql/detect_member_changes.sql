WITH sales AS ${ranked_sales}, incoming AS (
    SELECT 'customer' AS entity, source_system, source_entity, customer_id AS member_src_id,
        customer_row_hash AS incoming_hash, src_id
    FROM sales WHERE last_of_customer
    UNION ALL
    SELECT 'employee', source_system, source_entity, employee_id, employee_row_hash, src_id
    FROM sales WHERE last_of_employee
), versions AS (
    SELECT 'customer' AS entity, source_system, source_entity, customer_src_id AS member_src_id,
        customer_row_hash AS stored_hash, is_active
    FROM ce_customers_scd
    UNION ALL
    SELECT 'employee', source_system, source_entity, employee_src_id, employee_row_hash, is_active
    FROM ce_employees_scd
)
SELECT DISTINCT entity, source_system, member_src_id,
    if(stored_hash IS NULL, 'new', 'changed') AS change_type, incoming_hash, src_id
FROM incoming LEFT JOIN versions USING (entity, source_system, source_entity, member_src_id)
WHERE stored_hash IS NULL OR (is_active AND stored_hash <> incoming_hash)
