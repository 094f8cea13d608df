SELECT count(*) AS transactions, sum(amount)::DECIMAL(18, 2) AS revenue,
    sum(profit)::DECIMAL(18, 2) AS gross_profit, avg(amount) AS avg_sale_amount,
    avg(discount) AS avg_discount_pct,
    (sum(amount) FILTER (discount > 20))::DECIMAL(18, 2) AS deep_discount_revenue
FROM ${described_sales}
