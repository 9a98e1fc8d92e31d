WITH winners AS ($winning_customers),
unkeyed AS (SELECT DISTINCT * FROM source_customers WHERE customer_name || customer_email IS NULL),
incoming AS (FROM winners UNION ALL SELECT * EXCLUDE customer_id FROM unkeyed)
SELECT customer_id, customer_id AS previous_id, if(customer_id IS NULL, 'inserted', 'updated') AS action,
       incoming.*, TIMESTAMP '2024-07-08 03:00:00' AS load_dttm
FROM incoming LEFT JOIN d_customer USING (customer_name, customer_email)
UNION ALL BY NAME
SELECT *, customer_id AS previous_id, 'kept' AS action
FROM d_customer ANTI JOIN winners USING (customer_name, customer_email)
