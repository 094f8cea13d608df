-- A fact gets the latest version that had begun both by its date of sale and by its load day.
WITH versions AS ${daily_versions}, sales AS (
    SELECT *, least(transaction_dt, load_day) AS seen_by,
        arg_max(product_unit_cost, src_id)
            OVER (PARTITION BY source_system, product_id, load_day) AS cost
    FROM ${staged_sales}
)
SELECT source_system, transaction_id AS transaction_src_id, load_day,
    (SELECT max(start_dt) FROM versions v
        WHERE entity = 'customer' AND v.source_system = s.source_system AND start_dt <= seen_by
        AND member_id = s.customer_id AND transaction_dt < DATE '9999-12-31') AS customer_start_dt,
    (SELECT max(start_dt) FROM versions v
        WHERE entity = 'employee' AND v.source_system = s.source_system AND start_dt <= seen_by
        AND member_id = s.employee_id AND transaction_dt < DATE '9999-12-31') AS employee_start_dt,
    transaction_sale_amount AS sale_amount,
    try_cast(transaction_sale_amount - transaction_quantity_sold * cost::DECIMAL(24, 2)
        AS DECIMAL(12, 2)) AS gross_profit
FROM sales s
