SELECT transaction_id, product_id, customer_id, employee_id, store_branch_id, shipping_id,
    supplier_id, payment_method AS junk_payment_method, currency_paid AS junk_currency_paid,
    sales_channel AS junk_sales_channel, shipment_status AS junk_shipment_status,
    strftime(day, '%Y%m%d')::INTEGER AS event_date_key,
    coalesce(strftime(shipped, '%Y%m%d')::INTEGER, -1) AS shipped_date_key,
    coalesce(strftime(delivered, '%Y%m%d')::INTEGER, -1) AS delivery_date_key,
    quantity, discount AS discount_pct, amount AS sale_amount,
    try_cast(profit AS DECIMAL(12, 2)) AS gross_profit,
    try_cast(margin AS DECIMAL(8, 4)) AS profit_margin
FROM ${described_sales}
