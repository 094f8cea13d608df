-- Ids other than the unknown member's are open, and null here.
SELECT NULL::BIGINT AS product_surr_id, m.product_src_id AS product_code, m.source_system,
    m.source_entity, m.product_category, m.product_name, m.product_unit_cost, m.product_unit_price,
    m.product_warranty_period,
    CASE WHEN m.action = 'inserted' THEN 'inserted'
        WHEN (m.product_category, m.product_name, m.product_unit_cost, m.product_unit_price,
            m.product_warranty_period) IS DISTINCT FROM (p.product_category, p.product_name,
            p.product_unit_cost, p.product_unit_price, p.product_warranty_period) THEN 'updated'
        ELSE 'kept' END AS action
FROM ${merge_products} m LEFT JOIN ce_products p ON p.product_id = m.product_id
WHERE m.product_id IS DISTINCT FROM -1
UNION ALL
SELECT -1, 'n. a.', 'MANUAL', 'MANUAL', 'n. a.', 'n. a.', 0, 0, NULL, 'kept'
