SELECT year, store_branch_state, sum(amount)::DECIMAL(18, 2) AS revenue,
    sum(profit)::DECIMAL(18, 2) AS gross_profit
FROM ${described_sales} GROUP BY ALL
