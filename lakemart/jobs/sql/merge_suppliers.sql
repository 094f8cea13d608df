-- The id of a new supplier is open, and null here.
WITH incoming AS (
    SELECT supplier_id AS supplier_src_id, source_system, source_entity,
        struct_pack(supplier_name := coalesce(supplier_name, 'n. a.'), supplier_email,
            supplier_number, supplier_primary_contact, supplier_location) AS fresh
    FROM ${ranked_sales} WHERE last_of_supplier
), stored AS (
    SELECT *, struct_pack(supplier_name, supplier_email, supplier_number, supplier_primary_contact,
        supplier_location) AS held
    FROM ce_suppliers
)
SELECT supplier_id, supplier_src_id, source_system, source_entity, unnest(coalesce(fresh, held)),
    CASE WHEN held IS NULL THEN 'inserted'
        WHEN coalesce(fresh, held) IS DISTINCT FROM held THEN 'updated' ELSE 'kept' END AS action
FROM stored FULL JOIN incoming USING (supplier_src_id, source_system, source_entity)
