SELECT feed.source_system, count(src_id) AS total_rows,
    count(*) FILTER (verdict = 'valid') AS staged_rows,
    count(*) FILTER (verdict = 'duplicate') AS duplicate_rows,
    count(*) FILTER (verdict = 'invalid') AS invalid_rows,
    count(DISTINCT [trim(transaction_id, ' ')]) FILTER (verdict = 'invalid') AS rejected_rows,
    coalesce(sum(amount) FILTER (verdict = 'valid'), 0)::DECIMAL(18, 2) AS staged_amount
FROM (VALUES ('OFFLINE'), ('ONLINE')) feed(source_system)
LEFT JOIN ${judged_sales} USING (source_system)
GROUP BY ALL
