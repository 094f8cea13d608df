WITH keys AS (
    SELECT 'ce_suppliers' AS table_name, [supplier_src_id, source_system, source_entity] AS parts
    FROM ce_suppliers
    UNION ALL
    SELECT 'ce_shippings', [shipping_src_id, source_system, source_entity] FROM ce_shippings
    UNION ALL
    SELECT 'ce_store_branches', [store_branch_src_id, source_system, source_entity]
    FROM ce_store_branches
    UNION ALL
    SELECT 'ce_products', [product_src_id, source_system, source_entity] FROM ce_products
    UNION ALL
    SELECT 'ce_customers_scd', [customer_src_id, source_system, source_entity, start_dt::TEXT]
    FROM ce_customers_scd
    UNION ALL
    SELECT 'ce_employees_scd', [employee_src_id, source_system, source_entity, start_dt::TEXT]
    FROM ce_employees_scd
    UNION ALL
    SELECT 'ce_transactions', [transaction_src_id, source_system, source_entity]
    FROM ce_transactions
), checked(table_name, entity) AS (
    VALUES ('ce_suppliers', 'supplier'), ('ce_shippings', 'shipping'),
        ('ce_store_branches', 'store_branch'), ('ce_products', 'product'),
        ('ce_customers_scd', 'customer'), ('ce_employees_scd', 'employee'),
        ('ce_transactions', 'transaction')
)
SELECT table_name,
    entity || '_src_id, source_system, source_entity'
        || if(table_name LIKE '%scd', ', start_dt', '') AS key_columns,
    coalesce(sum(n), 0)::BIGINT AS total_rows,
    coalesce(sum(n) FILTER (list_count(parts) < len(parts)), 0)::BIGINT AS null_rows,
    count(*) FILTER (n > 1) AS repeated_keys,
    coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS repeated_rows
FROM checked LEFT JOIN (SELECT *, count(*) AS n FROM keys GROUP BY ALL) USING (table_name)
GROUP BY ALL
