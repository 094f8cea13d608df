SELECT source_system, transaction_id, customer_id, employee_id, customer_row_hash, employee_row_hash
FROM ${staged_sales}
