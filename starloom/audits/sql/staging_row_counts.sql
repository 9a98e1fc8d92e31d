SELECT 'orders_read' AS stage, count(*) AS row_count FROM source_orders
UNION ALL SELECT 'customers_read', count(*) FROM source_customers
UNION ALL SELECT 'orders_landed', count(*) FROM (SELECT DISTINCT * FROM source_orders)
UNION ALL SELECT 'customers_landed', count(*) FROM (SELECT DISTINCT * FROM source_customers)
UNION ALL SELECT 'craftsman_versions', count(*) FROM (SELECT DISTINCT COLUMNS('^craftsman_') FROM source_orders)
UNION ALL SELECT 'product_versions', count(*) FROM (SELECT DISTINCT COLUMNS('^product_') FROM source_orders)
UNION ALL SELECT 'orders_staged', count(*) FROM ($keyed_orders)
