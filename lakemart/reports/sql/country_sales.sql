SELECT customer_country, count(*) AS transactions, sum(amount)::DECIMAL(18, 2) AS revenue
FROM ${described_sales} WHERE customer_is_current GROUP BY ALL
