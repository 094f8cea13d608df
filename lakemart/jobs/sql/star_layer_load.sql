WITH facts AS ${fact_transactions}, sizes AS (
    SELECT 'dm_suppliers' AS table_name, count(*) + 1 AS row_count
    FROM ce_suppliers WHERE supplier_id <> -1
    UNION ALL SELECT 'dm_shippings', count(*) + 1 FROM ce_shippings WHERE shipping_id <> -1
    UNION ALL
    SELECT 'dm_store_branches', count(*) + 1 FROM ce_store_branches WHERE store_branch_id <> -1
    UNION ALL SELECT 'dm_products', count(*) + 1 FROM ce_products WHERE product_id <> -1
    UNION ALL SELECT 'dm_customers_scd', count(*) + 1 FROM ce_customers_scd WHERE customer_id <> -1
    UNION ALL SELECT 'dm_employees_scd', count(*) + 1 FROM ce_employees_scd WHERE employee_id <> -1
    UNION ALL SELECT 'dm_junk_transactions', count(*) FROM ${dim_junk}
    UNION ALL SELECT 'dim_dates', count(*) FROM ${dim_dates}
), links AS (
    UNPIVOT (
        SELECT supplier_id AS dm_suppliers, shipping_id AS dm_shippings,
            store_branch_id AS dm_store_branches, product_id AS dm_products,
            customer_id AS dm_customers_scd, employee_id AS dm_employees_scd,
            shipped_date_key AS dim_dates,
            if(flags IS NOT DISTINCT FROM ['n. a.', 'n. a.', 'n. a.', 'n. a.'], -1,
                dense_rank() OVER (ORDER BY flags)) AS dm_junk_transactions
        FROM (SELECT *, [*COLUMNS('^junk_')] AS flags FROM facts)
    ) ON COLUMNS(*) INTO NAME table_name VALUE member
)
SELECT table_name, row_count, count(DISTINCT member) AS members_used,
    count(*) FILTER (member = -1) AS unknown_facts
FROM sizes LEFT JOIN links USING (table_name)
GROUP BY ALL
UNION ALL
SELECT 'fct_transactions_dd', count(*), NULL, NULL FROM facts
