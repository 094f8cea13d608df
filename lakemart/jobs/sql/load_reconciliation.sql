WITH compared AS (
    SELECT t.source_system, t.transaction_dt, t.transaction_sale_amount AS booked,
        s.transaction_sale_amount AS staged,
        CASE WHEN s.src_id IS NULL THEN 'no_source'
            WHEN (t.transaction_dt, t.transaction_quantity_sold, t.transaction_discount_pct, booked)
                = (s.transaction_dt, s.transaction_quantity_sold, s.transaction_discount_pct, staged)
            THEN 'agrees' ELSE 'differs' END AS outcome
    FROM ce_transactions t LEFT JOIN ${staged_sales} s
        ON (t.transaction_src_id, t.source_system, t.source_entity)
            = (s.transaction_id, s.source_system, s.source_entity)
    UNION ALL
    SELECT source_system, transaction_dt, transaction_sale_amount, transaction_sale_amount, 'agrees'
    FROM ${unknown_sales}
)
SELECT source_system, strftime(transaction_dt, '%Y%m')::INTEGER AS month_key, outcome,
    count(*) AS sales, sum(booked)::DECIMAL(18, 2) AS booked_amount,
    coalesce(sum(staged), 0)::DECIMAL(18, 2) AS staged_amount
FROM compared
GROUP BY ALL
