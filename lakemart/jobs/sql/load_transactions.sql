-- The ids of the new transactions are open, and null here.
SELECT NULL::BIGINT AS transaction_id, s.source_system, s.transaction_id AS transaction_src_id,
    transaction_dt, transaction_sale_amount, shipment_status AS transaction_shipment_status,
    s.product_id AS product_src_id, coalesce(s.store_branch_id, 'n. a.') AS store_branch_src_id,
    coalesce(s.shipping_id, 'n. a.') AS shipping_src_id,
    coalesce(c.customer_src_id, 'n. a.') AS customer_src_id, c.start_dt AS customer_start_dt,
    coalesce(e.employee_src_id, 'n. a.') AS employee_src_id, e.start_dt AS employee_start_dt
FROM ${unknown_sales} s
LEFT JOIN ${version_customers} c ON c.customer_src_id = s.customer_id
    AND (c.source_system, c.source_entity) = (s.source_system, s.source_entity)
    AND c.start_dt <= transaction_dt AND transaction_dt < c.end_dt
LEFT JOIN ${version_employees} e ON e.employee_src_id = s.employee_id
    AND (e.source_system, e.source_entity) = (s.source_system, s.source_entity)
    AND e.start_dt <= transaction_dt AND transaction_dt < e.end_dt
QUALIFY row_number() OVER (
    PARTITION BY s.source_system, s.src_id ORDER BY c.start_dt DESC, e.start_dt DESC) = 1
