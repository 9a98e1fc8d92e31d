-- The complete natural key and the attributes of every member row in the source.
SELECT 'customer' AS dimension, customer_name AS key_name, customer_email AS key_detail,
       NULL::DECIMAL(15, 2) AS key_price, [customer_address, customer_birthday::VARCHAR] AS attributes
FROM source_customers WHERE customer_name || customer_email IS NOT NULL
UNION ALL
SELECT 'craftsman', craftsman_name, craftsman_email, NULL, [craftsman_address, craftsman_birthday::VARCHAR]
FROM source_orders WHERE craftsman_name || craftsman_email IS NOT NULL
UNION ALL
SELECT 'product', product_name, product_description, product_price, [product_type]
FROM source_orders WHERE product_name || product_description || product_price IS NOT NULL
