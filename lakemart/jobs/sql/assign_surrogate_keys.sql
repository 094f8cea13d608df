-- Without surrogate_id, which is open for the new keys.
SELECT source_system, transaction_src_id, min(transaction_id) AS known_id
FROM (
    SELECT source_system, source_entity, trim(transaction_id, ' ') AS transaction_src_id
    FROM ${raw_sales}
)
LEFT JOIN ce_transactions USING (transaction_src_id, source_system, source_entity)
WHERE transaction_src_id <> ''
GROUP BY ALL
