WITH winners AS ($winning_customers)
SELECT customer_id, customer_id AS previous_id, winners.*, true AS touched
FROM winners LEFT JOIN d_customer USING (customer_name, customer_email)
UNION ALL BY NAME
SELECT * EXCLUDE load_dttm, customer_id AS previous_id, false AS touched
FROM d_customer ANTI JOIN winners USING (customer_name, customer_email)
