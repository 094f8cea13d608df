WITH joins (column_name, target) AS (
    VALUES ('product_surr_id', 'dm_products'), ('customer_surr_id', 'dm_customers_scd'),
        ('employee_surr_id', 'v_employees_public'), ('store_branch_surr_id', 'dm_store_branches'),
        ('shipping_surr_id', 'dm_shippings'), ('supplier_surr_id', 'dm_suppliers'),
        ('junk_surr_id', 'dm_junk_transactions'), ('event_date_key', 'dim_dates'),
        ('shipped_date_key', 'dim_dates'), ('delivery_date_key', 'dim_dates')
), staff AS (
    FROM ${employees_public} WHERE employee_id <> -1
), spellings (table_name, column_name, detail) AS (
    SELECT 'v_employees_public', 'employee_title', employee_title FROM staff
    UNION
    SELECT 'v_employees_public', 'employee_store_branch_state', store_branch_state FROM staff
    UNION
    SELECT 'dm_store_branches', 'store_branch_state', store_branch_state
    FROM ce_store_branches WHERE store_branch_id <> -1
    UNION
    SELECT 'dm_shippings', 'shipping_method', shipping_method
    FROM ce_shippings WHERE shipping_id <> -1
    UNION
    SELECT 'dm_junk_transactions', name, value
    FROM ${dim_junk} UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE junk_surr_id)))
)
SELECT 'join' AS kind, 'fct_transactions_dd' AS table_name, column_name,
    target || '.' || if(target = 'dim_dates', 'date_key', column_name) AS detail
FROM joins
UNION ALL
SELECT 'value', * FROM spellings WHERE detail <> 'n. a.'
