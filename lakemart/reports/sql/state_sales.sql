SELECT store_branch_state, sum(amount)::DECIMAL(18, 2) AS revenue, avg(amount) AS avg_sale_amount
FROM ${described_sales} GROUP BY ALL
