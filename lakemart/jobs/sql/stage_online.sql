SELECT src_id, customer_id, customer_firstname, customer_lastname, customer_country, customer_city,
    customer_phone_number, customer_email,
    product_id, product_category, product_name, product_unit_cost, product_unit_price,
    product_warranty_period, transaction_id, transaction_dt, transaction_quantity_sold,
    transaction_discount_pct, transaction_sale_amount, transaction_payment_method,
    transaction_currency_paid, transaction_sales_channel, employee_id, employee_firstname,
    employee_lastname, employee_title, employee_email, employee_phone_number, employee_salary,
    supplier_id, supplier_name, supplier_email, supplier_number, supplier_primary_contact,
    supplier_location, shipping_id, shipping_method, shipping_carrier, shipped_dt, delivery_dt,
    shipment_status
FROM ${staged_sales}
WHERE source_system = 'ONLINE'
