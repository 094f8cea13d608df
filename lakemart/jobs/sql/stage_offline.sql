SELECT src_id, customer_id, customer_firstname, customer_lastname, customer_email,
    product_id, product_category, product_name, product_unit_cost, product_unit_price,
    product_warranty_period, transaction_id, transaction_dt, transaction_quantity_sold,
    transaction_discount_pct, transaction_sale_amount, transaction_payment_method,
    transaction_currency_paid, transaction_sales_channel, employee_id, employee_firstname,
    employee_lastname, employee_title, employee_email, employee_phone_number, employee_salary,
    store_branch_id, store_branch_state, store_branch_city, store_branch_phone_number,
    store_branch_operating_days, store_branch_operating_hours, supplier_id, supplier_name,
    supplier_email, supplier_number, supplier_primary_contact, supplier_location
FROM ${staged_sales}
WHERE source_system = 'OFFLINE'
