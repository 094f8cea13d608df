SELECT attribute, attribute_value, count(*) AS transactions, sum(amount)::DECIMAL(18, 2) AS revenue
FROM ${described_sales} UNPIVOT INCLUDE NULLS (attribute_value
    FOR attribute IN (payment_method, currency_paid, sales_channel, shipment_status))
GROUP BY ALL
