WITH links AS (
    SELECT 'ce_transactions' AS table_name, column_name, id FROM ce_transactions UNPIVOT (
        id FOR column_name IN (product_id, shipping_id, store_branch_id, customer_id, employee_id))
    UNION ALL SELECT 'ce_products', 'supplier_id', supplier_id FROM ce_products
    UNION ALL SELECT 'ce_employees_scd', 'store_branch_id', store_branch_id FROM ce_employees_scd
    UNION ALL SELECT 'etl_log', 'run_id', run_id FROM etl_log
), targets AS (
    SELECT 'product_id' AS column_name, product_id AS id FROM ce_products
    UNION ALL SELECT 'shipping_id', shipping_id FROM ce_shippings
    UNION ALL SELECT 'store_branch_id', store_branch_id FROM ce_store_branches
    UNION ALL SELECT 'customer_id', customer_id FROM ce_customers_scd
    UNION ALL SELECT 'employee_id', employee_id FROM ce_employees_scd
    UNION ALL SELECT 'supplier_id', supplier_id FROM ce_suppliers
    UNION ALL SELECT 'run_id', run_id FROM etl_run
), foreign_keys(table_name, column_name) AS (
    VALUES ('ce_transactions', 'product_id'), ('ce_transactions', 'shipping_id'),
        ('ce_transactions', 'store_branch_id'), ('ce_transactions', 'customer_id'),
        ('ce_transactions', 'employee_id'), ('ce_products', 'supplier_id'),
        ('ce_employees_scd', 'store_branch_id'), ('etl_log', 'run_id')
)
SELECT k.table_name, k.column_name, count(l.table_name) AS total_rows,
    count(l.table_name) - count(l.id) AS null_rows, count(*) FILTER (l.id = -1) AS unknown_rows,
    count(*) FILTER (l.id <> -1 AND t.id IS NULL) AS dangling_rows,
    count(DISTINCT l.id) FILTER (l.id <> -1 AND t.id IS NULL) AS dangling_ids
FROM foreign_keys k
LEFT JOIN links l ON l.table_name = k.table_name AND l.column_name = k.column_name
LEFT JOIN targets t ON t.column_name = l.column_name AND t.id = l.id
GROUP BY ALL
