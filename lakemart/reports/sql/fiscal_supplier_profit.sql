SELECT if(month(day) = 1, year - 1, year) AS fiscal_year,
    ((month(day) + 10) % 12 // 3 + 1)::INTEGER AS fiscal_quarter, supplier_id, supplier_name,
    sum(amount)::DECIMAL(18, 2) AS revenue, sum(profit)::DECIMAL(18, 2) AS gross_profit
FROM ${described_sales} GROUP BY ALL
