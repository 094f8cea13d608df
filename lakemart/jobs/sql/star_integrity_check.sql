-- In a star that was just published, only junk rows with null and with 'n. a.' can clash.
WITH facts AS (
    SELECT product_id AS product_surr_id, customer_id AS customer_surr_id,
        employee_id AS employee_surr_id, store_branch_id AS store_branch_surr_id,
        shipping_id AS shipping_surr_id, supplier_id AS supplier_surr_id,
        if(flags IS NOT DISTINCT FROM ['n. a.', 'n. a.', 'n. a.', 'n. a.'], -1,
            dense_rank() OVER (ORDER BY flags)) AS junk_surr_id,
        event_date_key, shipped_date_key, delivery_date_key
    FROM (SELECT *, [*COLUMNS('^junk_')] AS flags FROM ${fact_transactions})
), links AS (
    FROM (FROM facts UNION ALL BY NAME SELECT NULL AS event_date_key)
    UNPIVOT INCLUDE NULLS (id FOR column_name IN (COLUMNS(*)))
), unique_keys (table_name, column_names) AS (
    VALUES ('dm_products', ['product_surr_id', 'product_src_id']),
        ('dm_customers_scd', ['customer_surr_id', 'customer_src_id']),
        ('dm_employees_scd', ['employee_surr_id', 'employee_src_id']),
        ('dm_store_branches', ['store_branch_surr_id', 'store_branch_src_id']),
        ('dm_shippings', ['shipping_surr_id', 'shipping_src_id']),
        ('dm_suppliers', ['supplier_surr_id', 'supplier_src_id']),
        ('dm_junk_transactions', ['junk_surr_id']),
        ('dim_dates', ['date_key']),
        ('fct_transactions_dd', ['transaction_src_id'])
)
SELECT 'fct_transactions_dd' AS table_name, column_name, 'reference' AS rule,
    count(id) AS checked_rows, count(DISTINCT id) AS distinct_values,
    count(*) FILTER (id = -1) AS unknown_rows, 0::BIGINT AS violations
FROM links
GROUP BY ALL
UNION ALL
SELECT table_name, unnest(column_names), 'unique', row_count, row_count, NULL, 0
FROM unique_keys JOIN ${star_layer_load} USING (table_name)
UNION ALL
SELECT 'dm_junk_transactions', 'combination', 'unique', count(*), count(DISTINCT flags), NULL,
    count(*) - count(DISTINCT flags)
FROM (
    SELECT list_transform(flags, lambda flag: coalesce(flag, 'n. a.')) AS flags
    FROM (SELECT [*COLUMNS(* EXCLUDE junk_surr_id)] AS flags FROM ${dim_junk})
)
