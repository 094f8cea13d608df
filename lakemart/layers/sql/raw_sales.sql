-- The raw rows of both feeds.
SELECT 'OFFLINE' AS source_system, 'SALES_OFFLINE' AS source_entity, * FROM sales_offline
UNION ALL BY NAME
SELECT 'ONLINE' AS source_system, 'SALES_ONLINE' AS source_entity, * FROM sales_online
