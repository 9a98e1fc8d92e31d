-- The keyed source orders with the ids of the members that the warehouse has; null for the others.
FROM ($keyed_orders)
NATURAL LEFT JOIN (SELECT customer_name, customer_email, min(customer_id) AS customer_id FROM d_customer GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT craftsman_name, craftsman_email, min(craftsman_id) AS craftsman_id FROM d_craftsman GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT product_name, product_description, product_price, min(product_id) AS product_id FROM d_product GROUP BY ALL
)
