SELECT source_system, batch_id, fault.rule, count(*) AS rejects, min(src_id) AS first_src_id
FROM (SELECT *, unnest(faults) AS fault FROM ${kept_rejects}) GROUP BY ALL
