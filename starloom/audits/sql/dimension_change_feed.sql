WITH compared AS (
    SELECT 'customer' AS dimension, customer_id AS member_id, unnest(['address', 'birthday']) AS attribute,
           unnest([d.customer_address, d.customer_birthday::VARCHAR]) AS old_value,
           unnest([s.customer_address, s.customer_birthday::VARCHAR]) AS new_value
    FROM d_customer d JOIN ($winning_customers) s USING (customer_name, customer_email)
    UNION ALL
    SELECT 'craftsman', craftsman_id, unnest(['address', 'birthday']),
           unnest([d.craftsman_address, d.craftsman_birthday::VARCHAR]),
           unnest([s.craftsman_address, s.craftsman_birthday::VARCHAR])
    FROM d_craftsman d JOIN ($winning_craftsmen) s USING (craftsman_name, craftsman_email)
    UNION ALL
    SELECT 'product', product_id, 'type', d.product_type, s.product_type
    FROM d_product d JOIN ($winning_products) s USING (product_name, product_description, product_price)
)
FROM compared WHERE old_value IS DISTINCT FROM new_value
