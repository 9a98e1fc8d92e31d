SELECT DISTINCT ON (product_name, product_description, product_price)
       product_name, product_description, product_type, product_price
FROM source_orders WHERE product_name || product_description || product_price IS NOT NULL
ORDER BY order_created_date DESC NULLS LAST, product_type DESC NULLS LAST
