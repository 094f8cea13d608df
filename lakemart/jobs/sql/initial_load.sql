WITH sales AS ${ranked_sales}
SELECT s.source_system, s.transaction_id AS transaction_src_id,
    strftime(s.transaction_dt, '%Y%m%d')::INTEGER AS event_date_key,
    if(c.src_id IS NULL, 'n. a.', c.customer_email) AS customer_email,
    if(e.src_id IS NULL, 'n. a.', e.employee_title) AS employee_title,
    coalesce(p.product_category, 'n. a.') AS product_category,
    coalesce(su.supplier_name, 'n. a.') AS supplier_name,
    coalesce(b.store_branch_city, 'n. a.') AS store_branch_city,
    coalesce(sh.shipping_method, 'n. a.') AS shipping_method,
    s.transaction_payment_method AS payment_method, s.transaction_sale_amount AS sale_amount,
    try_cast(s.transaction_sale_amount
        - s.transaction_quantity_sold * p.product_unit_cost::DECIMAL(24, 2)
        AS DECIMAL(12, 2)) AS gross_profit
FROM (
    SELECT *, transaction_dt >= DATE '1900-01-01' AND transaction_dt < DATE '9999-12-31' AS in_time
    FROM sales
) s
JOIN sales p
    ON p.last_of_product AND p.source_system = s.source_system AND p.product_id = s.product_id
LEFT JOIN sales su
    ON su.last_of_supplier AND su.source_system = s.source_system AND su.supplier_id = p.supplier_id
LEFT JOIN sales b ON b.last_of_branch AND b.store_branch_id = s.store_branch_id
LEFT JOIN sales sh ON sh.last_of_shipping AND sh.shipping_id = s.shipping_id
LEFT JOIN sales c ON c.last_of_customer AND c.source_system = s.source_system
    AND c.customer_id = if(s.in_time, s.customer_id, NULL)
LEFT JOIN sales e ON e.last_of_employee AND e.source_system = s.source_system
    AND e.employee_id = if(s.in_time, s.employee_id, NULL)
