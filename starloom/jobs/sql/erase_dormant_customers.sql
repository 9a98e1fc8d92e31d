WITH dormant AS (
    SELECT customer_id FROM d_customer c
    WHERE coalesce(
        (SELECT max(greatest(order_created_date, order_completion_date))
         FROM f_order WHERE customer_id = c.customer_id),
        load_dttm::DATE
    ) < DATE '2022-07-08'
    AND NOT EXISTS (FROM source_customers WHERE customer_name = c.customer_name AND customer_email = c.customer_email)
), stored AS (
    SELECT 'd_customer' AS table_name, customer_id AS row_id, * FROM d_customer
    UNION ALL BY NAME
    SELECT 'customer_report_datamart' AS table_name, id AS row_id, * FROM customer_report_datamart
)
SELECT table_name, row_id, customer_id,
       if(erased, 'erased-' || customer_id, customer_name) AS customer_name,
       if(erased, 'erased-' || customer_id, customer_address) AS customer_address,
       if(erased, DATE '1900-01-01', customer_birthday) AS customer_birthday,
       if(erased, 'erased-' || customer_id, customer_email) AS customer_email,
       erased
FROM (SELECT *, customer_id IN (FROM dormant) AS erased FROM stored)
