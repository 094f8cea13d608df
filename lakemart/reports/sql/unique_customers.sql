SELECT count(DISTINCT s.customer_id) FILTER (customer_is_current) AS active_versions,
    count(DISTINCT (c.customer_src_id, c.source_system, c.source_entity))
        FILTER (s.customer_id <> -1) AS members,
    count(DISTINCT s.customer_src_id) AS people
FROM ${described_sales} s LEFT JOIN ce_customers_scd c ON c.customer_id = s.customer_id
