SELECT employee_title, count(*) AS transactions, sum(amount)::DECIMAL(18, 2) AS revenue
FROM ${described_sales} WHERE employee_is_current GROUP BY ALL
