WITH entries AS (
    SELECT DISTINCT * FROM ($source_keys)
    UNION ALL BY NAME
    SELECT 'customer' AS dimension, customer_name AS key_name, customer_email AS key_detail, customer_id AS id
    FROM d_customer
    UNION ALL BY NAME
    SELECT 'craftsman' AS dimension, craftsman_name AS key_name, craftsman_email AS key_detail, craftsman_id AS id
    FROM d_craftsman
    UNION ALL BY NAME
    SELECT 'product' AS dimension, product_name AS key_name, product_description AS key_detail,
           product_price AS key_price, product_id AS id
    FROM d_product WHERE product_price IS NOT NULL
)
SELECT dimension, key_name, key_detail, key_price,
       count(attributes) AS source_versions, count(id) AS warehouse_rows, min(id) AS lowest_id
FROM entries WHERE key_name || key_detail IS NOT NULL
GROUP BY ALL HAVING source_versions > 1 OR warehouse_rows > 1
