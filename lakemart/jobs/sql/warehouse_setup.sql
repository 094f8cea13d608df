SELECT 'ce_suppliers' AS table_name, count(*) + 1 AS row_count, 1::BIGINT AS unknown_rows
FROM ce_suppliers WHERE supplier_id <> -1
UNION ALL SELECT 'ce_shippings', count(*) + 1, 1 FROM ce_shippings WHERE shipping_id <> -1
UNION ALL
SELECT 'ce_store_branches', count(*) + 1, 1 FROM ce_store_branches WHERE store_branch_id <> -1
UNION ALL SELECT 'ce_products', count(*) + 1, 1 FROM ce_products WHERE product_id <> -1
UNION ALL SELECT 'ce_customers_scd', count(*) + 1, 1 FROM ce_customers_scd WHERE customer_id <> -1
UNION ALL SELECT 'ce_employees_scd', count(*) + 1, 1 FROM ce_employees_scd WHERE employee_id <> -1
UNION ALL
SELECT 'ce_transactions', count(*), count(*) FILTER (transaction_id = -1) FROM ce_transactions
UNION ALL SELECT unnest(['dim_dates', 'dm_suppliers', 'dm_shippings', 'dm_store_branches',
    'dm_products', 'dm_customers_scd', 'dm_employees_scd', 'dm_junk_transactions']), 1, 1
UNION ALL SELECT 'fct_transactions_dd', 0, 0
