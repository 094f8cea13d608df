WITH dates AS (
    SELECT unnest([transaction_dt, transaction_shipped_dt, transaction_delivery_dt]) AS d
    FROM ce_transactions
), days AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM dates
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS full_date, day(d)::INTEGER AS day_of_month,
    month(d)::INTEGER AS month_num, monthname(d) AS month_name, quarter(d)::INTEGER AS quarter,
    year(d)::INTEGER AS year, isodow(d)::INTEGER AS day_of_week_num, dayname(d) AS day_of_week_name,
    isodow(d) > 5 AS is_weekend, if(month(d) = 1, year(d) - 1, year(d))::INTEGER AS fiscal_year,
    ((month(d) + 10) % 12 // 3 + 1)::INTEGER AS fiscal_quarter
FROM days
UNION ALL
SELECT -1, DATE '1900-01-01', 1, 1, 'n. a.', 1, 1900, 1, 'n. a.', false, 1900, 1
