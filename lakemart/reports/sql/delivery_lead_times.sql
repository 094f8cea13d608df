SELECT year(shipped)::INTEGER AS ship_year, shipping_carrier, count(*) AS shipments,
    count(delivered) AS deliveries, avg(shipped - day) AS avg_days_to_ship,
    avg(delivered - shipped) AS avg_days_in_transit,
    max(delivered - shipped)::INTEGER AS max_days_in_transit
FROM ${described_sales} WHERE shipped IS NOT NULL GROUP BY ALL
