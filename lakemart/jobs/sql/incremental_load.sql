WITH suppliers AS ${merge_suppliers}, branches AS ${merge_store_branches},
    shippings AS ${insert_shippings}, products AS ${merge_products},
    customers AS ${version_customers}, employees AS ${version_employees},
old_facts AS (
    SELECT s.source_system, s.source_entity, s.transaction_src_id,
        strftime(s.day, '%Y%m%d')::INTEGER AS event_date_key,
        if(s.customer_id = -1, 'n. a.', c.customer_email) AS customer_email,
        if(s.employee_id = -1, 'n. a.', e.employee_title) AS employee_title,
        if(s.product_id = -1, 'n. a.', p.product_category) AS product_category,
        if(s.supplier_id = -1, 'n. a.', su.supplier_name) AS supplier_name,
        if(s.store_branch_id = -1, 'n. a.', b.store_branch_city) AS store_branch_city,
        if(s.shipping_id = -1, 'n. a.', sh.shipping_method) AS shipping_method,
        s.payment_method, s.amount AS sale_amount,
        try_cast(s.profit AS DECIMAL(12, 2)) AS gross_profit, false AS is_new
    FROM ${described_sales} s
    LEFT JOIN customers c ON c.customer_id = s.customer_id
    LEFT JOIN employees e ON e.employee_id = s.employee_id
    LEFT JOIN products p ON p.product_id = s.product_id
    LEFT JOIN suppliers su ON su.supplier_id = s.supplier_id
    LEFT JOIN branches b ON b.store_branch_id = s.store_branch_id
    LEFT JOIN shippings sh ON sh.shipping_id = s.shipping_id
), new_facts AS (
    SELECT s.source_system, s.source_entity, s.transaction_id,
        strftime(s.transaction_dt, '%Y%m%d')::INTEGER,
        if(c.action IS NULL, 'n. a.', c.customer_email),
        if(e.action IS NULL, 'n. a.', e.employee_title),
        p.product_category, coalesce(su.supplier_name, 'n. a.'),
        if(b.action IS NULL, 'n. a.', b.store_branch_city),
        if(sh.action IS NULL, 'n. a.', sh.shipping_method),
        s.transaction_payment_method, s.transaction_sale_amount,
        try_cast(s.transaction_sale_amount
            - s.transaction_quantity_sold * p.product_unit_cost::DECIMAL(24, 2) AS DECIMAL(12, 2)),
        true
    FROM (SELECT *, (source_system, source_entity) AS feed FROM ${unknown_sales}) s
    JOIN products p
        ON p.product_src_id = s.product_id AND (p.source_system, p.source_entity) = feed
    LEFT JOIN suppliers su
        ON su.supplier_src_id = p.supplier_src_id AND (su.source_system, su.source_entity) = feed
    LEFT JOIN branches b
        ON b.store_branch_src_id = s.store_branch_id AND (b.source_system, b.source_entity) = feed
    LEFT JOIN shippings sh
        ON sh.shipping_src_id = s.shipping_id AND (sh.source_system, sh.source_entity) = feed
    LEFT JOIN customers c
        ON c.customer_src_id = s.customer_id AND (c.source_system, c.source_entity) = feed
        AND c.start_dt <= s.transaction_dt AND s.transaction_dt < c.end_dt
    LEFT JOIN employees e
        ON e.employee_src_id = s.employee_id AND (e.source_system, e.source_entity) = feed
        AND e.start_dt <= s.transaction_dt AND s.transaction_dt < e.end_dt
    QUALIFY row_number() OVER (
        PARTITION BY feed, s.src_id ORDER BY c.start_dt DESC, e.start_dt DESC) = 1
)
SELECT * FROM old_facts UNION ALL SELECT * FROM new_facts
