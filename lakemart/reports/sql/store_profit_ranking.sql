SELECT (row_number() OVER (ORDER BY sum(profit) DESC NULLS LAST, store_branch_id))::INTEGER
        AS rank_no,
    store_branch_id, store_branch_city, store_branch_state,
    sum(profit)::DECIMAL(18, 2) AS gross_profit
FROM ${described_sales} GROUP BY 2, 3, 4
