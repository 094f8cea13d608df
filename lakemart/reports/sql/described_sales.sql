-- Every core transaction with its members, profit and margin. A link that is -1 or names no row
-- shows as -1 and 'n. a.'. The margin is worked out in whole cents, halves away from zero.
SELECT t.transaction_id, t.transaction_src_id, t.source_system, t.source_entity,
    transaction_dt AS day, year(transaction_dt)::INTEGER AS year,
    transaction_shipped_dt AS shipped, transaction_delivery_dt AS delivered,
    transaction_payment_method AS payment_method, transaction_currency_paid AS currency_paid,
    transaction_sales_channel AS sales_channel, transaction_shipment_status AS shipment_status,
    transaction_quantity_sold AS quantity, transaction_discount_pct AS discount,
    transaction_sale_amount AS amount,
    (amount - quantity * product_unit_cost::DECIMAL(24, 2))::DECIMAL(24, 2) AS profit,
    (sign(profit) * sign(amount)
        * (((abs(profit) * 100)::HUGEINT * 20000 // nullif((abs(amount) * 100)::HUGEINT, 0)
        + 1) // 2))::DECIMAL(30, 0) * 0.0001 AS margin,
    coalesce(p.product_id, -1) AS product_id,
    coalesce(product_category, 'n. a.') AS product_category,
    coalesce(product_name, 'n. a.') AS product_name,
    coalesce(su.supplier_id, -1) AS supplier_id, coalesce(supplier_name, 'n. a.') AS supplier_name,
    coalesce(c.customer_id, -1) AS customer_id, customer_src_id,
    coalesce(c.is_active, true) AS customer_is_current,
    coalesce(customer_firstname, 'n. a.') AS customer_firstname,
    coalesce(customer_lastname, 'n. a.') AS customer_lastname,
    coalesce(customer_country, 'n. a.') AS customer_country,
    coalesce(e.employee_id, -1) AS employee_id, coalesce(e.is_active, true) AS employee_is_current,
    coalesce(employee_firstname, 'n. a.') AS employee_firstname,
    coalesce(employee_lastname, 'n. a.') AS employee_lastname,
    if(e.employee_id IS NULL, 'n. a.', employee_title) AS employee_title,
    coalesce(b.store_branch_id, -1) AS store_branch_id,
    if(b.store_branch_id IS NULL, 'n. a.', store_branch_state) AS store_branch_state,
    if(b.store_branch_id IS NULL, 'n. a.', store_branch_city) AS store_branch_city,
    coalesce(sh.shipping_id, -1) AS shipping_id,
    if(sh.shipping_id IS NULL, 'n. a.', shipping_method) AS shipping_method,
    if(sh.shipping_id IS NULL, 'n. a.', shipping_carrier) AS shipping_carrier
FROM ce_transactions t
LEFT JOIN ce_products p ON p.product_id = nullif(t.product_id, -1)
LEFT JOIN ce_suppliers su ON su.supplier_id = nullif(p.supplier_id, -1)
LEFT JOIN ce_customers_scd c ON c.customer_id = nullif(t.customer_id, -1)
LEFT JOIN ce_employees_scd e ON e.employee_id = nullif(t.employee_id, -1)
LEFT JOIN ce_store_branches b ON b.store_branch_id = nullif(t.store_branch_id, -1)
LEFT JOIN ce_shippings sh ON sh.shipping_id = nullif(t.shipping_id, -1)
