WITH actions AS (
    SELECT 'ce_suppliers' AS table_name, action FROM ${merge_suppliers}
    UNION ALL SELECT 'ce_shippings', action FROM ${insert_shippings}
    UNION ALL SELECT 'ce_store_branches', action FROM ${merge_store_branches}
    UNION ALL SELECT 'ce_products', action FROM ${merge_products}
    UNION ALL SELECT 'ce_customers_scd', action FROM ${version_customers}
    UNION ALL SELECT 'ce_employees_scd', action FROM ${version_employees}
    UNION ALL SELECT 'ce_transactions', 'kept' FROM ce_transactions
    UNION ALL SELECT 'ce_transactions', 'inserted' FROM ${unknown_sales}
    UNION ALL SELECT unnest(['ce_suppliers', 'ce_shippings', 'ce_store_branches', 'ce_products',
        'ce_customers_scd', 'ce_employees_scd', 'ce_transactions']), NULL
)
SELECT table_name, count(*) FILTER (action <> 'inserted') AS rows_before,
    count(*) FILTER (action = 'inserted') AS rows_inserted,
    count(*) FILTER (action IN ('updated', 'closed', 'overwritten')) AS rows_updated,
    count(action) AS rows_after
FROM actions GROUP BY ALL
