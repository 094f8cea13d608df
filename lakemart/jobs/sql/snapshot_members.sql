WITH ids AS (
    UNPIVOT (
        SELECT source_system, customer_id, product_id, employee_id, supplier_id, transaction_id,
            store_branch_id, shipping_id
        FROM ${staged_sales}
    ) ON COLUMNS('_id$') INTO NAME id_column VALUE id
), counted AS (
    SELECT source_system,
        unnest(['customer', 'product', 'employee', 'supplier', 'transaction', own]) AS entity
    FROM (VALUES ('OFFLINE', 'store_branch'), ('ONLINE', 'shipping')) feed(source_system, own)
)
SELECT c.source_system, entity, count(DISTINCT id) AS members,
    max(try_cast(regexp_extract(id, '^[A-Za-z]+([0-9]{1,18})$', 1) AS BIGINT)) AS high_water_mark
FROM counted c LEFT JOIN ids i ON i.source_system = c.source_system AND id_column = entity || '_id'
GROUP BY ALL
