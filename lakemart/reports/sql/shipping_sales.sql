SELECT attribute, attribute_value, sum(amount)::DECIMAL(18, 2) AS revenue
FROM ${described_sales}
UNPIVOT INCLUDE NULLS (attribute_value FOR attribute IN (shipping_method, shipping_carrier))
GROUP BY ALL
