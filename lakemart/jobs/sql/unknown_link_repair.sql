-- The load stores every member that a staged sale names, so those without versions are all found.
WITH facts AS (
    SELECT f.*, s AS staged, (f.source_system, f.source_entity) AS feed
    FROM ${described_sales} f LEFT JOIN ${staged_sales} s
        ON (f.transaction_src_id, f.source_system, f.source_entity)
            = (s.transaction_id, s.source_system, s.source_entity)
), products AS ${merge_products}, supplied AS (
    SELECT transaction_id, supplier_src_id
    FROM facts f JOIN products p ON p.product_id = nullif(f.product_id, -1)
    UNION ALL
    SELECT transaction_id, supplier_src_id
    FROM facts f JOIN products p
        ON p.product_src_id = staged.product_id AND (p.source_system, p.source_entity) = feed
    WHERE f.product_id = -1
), found AS (
    SELECT transaction_id, 'customer' AS entity, c.customer_src_id AS member_src_id,
        max(c.start_dt) AS member_start_dt
    FROM facts f JOIN ${version_customers} c
        ON c.customer_src_id = staged.customer_id AND (c.source_system, c.source_entity) = feed
    WHERE f.customer_id = -1 AND c.start_dt <= day AND day < c.end_dt
    GROUP BY ALL
    UNION ALL
    SELECT transaction_id, 'employee', e.employee_src_id, max(e.start_dt)
    FROM facts f JOIN ${version_employees} e
        ON e.employee_src_id = staged.employee_id AND (e.source_system, e.source_entity) = feed
    WHERE f.employee_id = -1 AND e.start_dt <= day AND day < e.end_dt
    GROUP BY ALL
    UNION ALL
    SELECT transaction_id, 'product', staged.product_id, NULL FROM facts WHERE product_id = -1
    UNION ALL
    SELECT transaction_id, 'shipping', staged.shipping_id, NULL FROM facts WHERE shipping_id = -1
    UNION ALL
    SELECT transaction_id, 'store_branch', staged.store_branch_id, NULL
    FROM facts WHERE store_branch_id = -1
    UNION ALL
    SELECT transaction_id, 'supplier', nullif(supplier_src_id, 'n. a.'), NULL
    FROM facts JOIN supplied USING (transaction_id) WHERE supplier_id = -1
)
SELECT found.*, amount AS sale_amount
FROM found JOIN facts USING (transaction_id)
WHERE member_src_id IS NOT NULL
