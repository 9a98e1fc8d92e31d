WITH winners AS ($winning_products),
incoming AS (
    FROM winners
    UNION
    SELECT product_name, product_description, product_type, product_price
    FROM source_orders WHERE product_name || product_description || product_price IS NULL
)
SELECT product_id, product_id AS previous_id, if(product_id IS NULL, 'inserted', 'updated') AS action,
       incoming.*, TIMESTAMP '2024-07-08 03:00:00' AS load_dttm
FROM incoming LEFT JOIN d_product USING (product_name, product_description, product_price)
UNION ALL BY NAME
SELECT *, product_id AS previous_id, 'kept' AS action
FROM d_product ANTI JOIN winners USING (product_name, product_description, product_price)
