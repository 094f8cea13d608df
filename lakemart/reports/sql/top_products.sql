SELECT (row_number() OVER (ORDER BY sum(amount) DESC, product_name))::INTEGER AS rank_no,
    product_name, sum(amount)::DECIMAL(18, 2) AS revenue
FROM ${described_sales} GROUP BY product_name QUALIFY rank_no <= 5
