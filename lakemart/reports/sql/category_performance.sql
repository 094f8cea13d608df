SELECT product_category, sum(amount)::DECIMAL(18, 2) AS revenue, sum(quantity)::BIGINT AS quantity,
    avg(margin) AS avg_profit_margin
FROM ${described_sales} GROUP BY ALL
