SELECT count(*) FILTER (weekend) AS weekend_transactions,
    count(*) FILTER (NOT weekend) AS weekday_transactions,
    coalesce(sum(amount) FILTER (weekend), 0)::DECIMAL(18, 2) AS weekend_revenue,
    coalesce(sum(amount) FILTER (NOT weekend), 0)::DECIMAL(18, 2) AS weekday_revenue
FROM (
    SELECT dayname(transaction_dt) IN ('Saturday', 'Sunday') AS weekend,
        transaction_sale_amount AS amount
    FROM ce_transactions
)
