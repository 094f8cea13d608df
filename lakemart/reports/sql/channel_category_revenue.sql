SELECT sales_channel, product_category, sum(amount)::DECIMAL(18, 2) AS revenue
FROM ${described_sales} GROUP BY ALL
