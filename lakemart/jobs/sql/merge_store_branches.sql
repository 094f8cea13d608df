-- The id of a new branch is open, and null here.
WITH incoming AS (
    SELECT store_branch_id AS store_branch_src_id, source_system, source_entity,
        struct_pack(store_branch_state := coalesce(store_branch_state, 'n. a.'),
            store_branch_city := coalesce(store_branch_city, 'n. a.'), store_branch_phone_number,
            store_branch_operating_days, store_branch_operating_hours) AS fresh
    FROM ${ranked_sales} WHERE last_of_branch
), stored AS (
    SELECT *, struct_pack(store_branch_state, store_branch_city, store_branch_phone_number,
        store_branch_operating_days, store_branch_operating_hours) AS held
    FROM ce_store_branches
)
SELECT store_branch_id, store_branch_src_id, source_system, source_entity,
    unnest(coalesce(fresh, held)),
    CASE WHEN held IS NULL THEN 'inserted'
        WHEN coalesce(fresh, held) IS DISTINCT FROM held THEN 'updated' ELSE 'kept' END AS action
FROM stored FULL JOIN incoming USING (store_branch_src_id, source_system, source_entity)
