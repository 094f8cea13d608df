WITH countries AS (
    SELECT customer_id, customer_country, first(customer_country) OVER (
        PARTITION BY customer_src_id, source_system, source_entity
        ORDER BY start_dt DESC, customer_id DESC) AS latest_country
    FROM ce_customers_scd
)
SELECT coalesce(customer_country, 'n. a.') AS country_then,
    coalesce(latest_country, 'n. a.') AS country_now, count(*) AS transactions,
    sum(transaction_sale_amount)::DECIMAL(18, 2) AS revenue
FROM ce_transactions t LEFT JOIN countries c ON c.customer_id = nullif(t.customer_id, -1)
GROUP BY ALL
