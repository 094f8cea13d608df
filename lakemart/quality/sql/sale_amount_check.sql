SELECT source_system, transaction_id, transaction_sale_amount AS sale_amount,
    round(transaction_quantity_sold * product_unit_price::DECIMAL(20, 2)
        * (1 - transaction_discount_pct * 0.01), 2)::DECIMAL(24, 2) AS expected_amount,
    (sale_amount - expected_amount)::DECIMAL(24, 2) AS difference
FROM ${staged_sales} WHERE abs(difference) > 0.01
