SELECT product_id, product_name, avg(margin) AS avg_profit_margin
FROM ${described_sales} WHERE margin IS NOT NULL
GROUP BY ALL ORDER BY avg_profit_margin DESC, product_id LIMIT 1
