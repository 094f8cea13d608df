SELECT source_system, batch_id, count(*) AS total_rows,
    count(*) FILTER (verdict = 'valid') AS valid_rows,
    count(*) FILTER (verdict = 'duplicate') AS duplicate_rows,
    count(*) FILTER (verdict = 'invalid') AS invalid_rows,
    coalesce(sum(amount) FILTER (verdict = 'valid'), 0)::DECIMAL(18, 2) AS revenue,
    min(day) FILTER (verdict = 'valid') AS first_sale_dt,
    max(day) FILTER (verdict = 'valid') AS last_sale_dt
FROM ${judged_sales} GROUP BY ALL
