-- The true counts that approx_unique_customers estimates.
SELECT year, sales_channel, count(*) AS transactions, count(DISTINCT customer_src_id) AS customers
FROM ${described_sales} WHERE customer_id <> -1 GROUP BY ALL
