SELECT year, month(day)::INTEGER AS month_num, monthname(day) AS month_name,
    sum(amount)::DECIMAL(18, 2) AS revenue, sum(profit)::DECIMAL(18, 2) AS gross_profit,
    row_number() OVER (PARTITION BY year ORDER BY gross_profit DESC NULLS LAST, month_num) = 1
        AS is_best_of_year
FROM ${described_sales} GROUP BY 1, 2, 3
