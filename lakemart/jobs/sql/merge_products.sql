-- The id of a new product is open, and null here. So is that of a new supplier, which makes
-- it differ from every stored one.
WITH incoming AS (
    SELECT s.product_id AS product_src_id, s.source_system, s.source_entity,
        if(s.supplier_id IS NULL, -1, known.supplier_id) AS fresh_supplier,
        coalesce(s.supplier_id, 'n. a.') AS fresh_code,
        struct_pack(product_category := coalesce(product_category, 'n. a.'),
            product_name := coalesce(product_name, 'n. a.'), product_unit_cost, product_unit_price,
            product_warranty_period) AS fresh
    FROM ${ranked_sales} s
    LEFT JOIN ce_suppliers known ON known.supplier_src_id = s.supplier_id
        AND (known.source_system, known.source_entity) = (s.source_system, s.source_entity)
    WHERE last_of_product
), stored AS (
    SELECT p.*, coalesce(s.supplier_src_id, 'n. a.') AS held_code,
        struct_pack(product_category, product_name, product_unit_cost, product_unit_price,
            product_warranty_period) AS held
    FROM ce_products p
    LEFT JOIN ce_suppliers s ON s.supplier_id = p.supplier_id AND s.supplier_id <> -1
)
SELECT product_id, product_src_id, source_system, source_entity,
    coalesce(fresh_code, held_code) AS supplier_src_id, unnest(coalesce(fresh, held)),
    CASE WHEN held IS NULL THEN 'inserted'
        WHEN fresh IS NOT NULL AND (fresh, fresh_supplier) IS DISTINCT FROM (held, supplier_id)
            THEN 'updated'
        ELSE 'kept' END AS action
FROM stored FULL JOIN incoming USING (product_src_id, source_system, source_entity)
