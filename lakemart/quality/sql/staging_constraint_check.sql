-- A row of nulls, which is not counted, keeps the columns of an empty feed in the result.
WITH offline AS (
    SELECT true AS counts, * FROM ${stage_offline} UNION ALL BY NAME SELECT false AS counts
), online AS (
    SELECT true AS counts, * FROM ${stage_online} UNION ALL BY NAME SELECT false AS counts
), cells AS (
    SELECT 'OFFLINE' AS source_system, * FROM (SELECT COLUMNS(*)::TEXT FROM offline)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (counts))))
    UNION ALL
    SELECT 'ONLINE', * FROM (SELECT COLUMNS(*)::TEXT FROM online)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (counts))))
)
SELECT source_system, column_name,
    count(*) FILTER (counts = 'true' AND cell IS NULL
        AND column_name NOT IN ('store_branch_id', 'shipping_id')
        AND regexp_matches(column_name, '(_id|name|category|title|payment_method|paid|channel)$'))
        AS null_violations,
    count(*) FILTER (length(cell) > CASE
        WHEN column_name LIKE '%currency%' THEN 10
        WHEN regexp_matches(column_name, '_id$') THEN 15
        WHEN regexp_matches(column_name, '(channel|number)$') THEN 20
        WHEN regexp_matches(column_name, 'email$|^(product|supplier|shipping)_') THEN 100
        ELSE 50 END) AS length_violations
FROM cells
WHERE NOT regexp_matches(column_name, '(src_id|cost|price|period|_dt|sold|pct|amount|salary)$')
GROUP BY ALL
