SELECT 2024 AS year, 1 AS quarter, sum(transaction_sale_amount)::DECIMAL(18, 2) AS revenue
FROM ce_transactions WHERE year(transaction_dt) = 2024 AND quarter(transaction_dt) = 1
