-- The staged sales, each marked for the members of which it is the last word.
SELECT *,
    supplier_id IS NOT NULL
        AND src_id = max(src_id) OVER (PARTITION BY source_system, supplier_id) AS last_of_supplier,
    shipping_id IS NOT NULL
        AND src_id = max(src_id) OVER (PARTITION BY source_system, shipping_id) AS last_of_shipping,
    store_branch_id IS NOT NULL
        AND src_id = max(src_id) OVER (PARTITION BY source_system, store_branch_id)
        AS last_of_branch,
    employee_id IS NOT NULL
        AND src_id = max(src_id) OVER (PARTITION BY source_system, employee_id) AS last_of_employee,
    src_id = max(src_id) OVER (PARTITION BY source_system, product_id) AS last_of_product,
    src_id = max(src_id) OVER (PARTITION BY source_system, customer_id) AS last_of_customer
FROM ${staged_sales}
