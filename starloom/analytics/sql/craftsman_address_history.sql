WITH days AS (
    SELECT craftsman_name, craftsman_email, order_created_date AS day, max(craftsman_address) AS craftsman_address
    FROM source_orders
    WHERE craftsman_name || craftsman_email || craftsman_address || order_created_date IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY craftsman_name, craftsman_email ORDER BY day)
              - row_number() OVER (PARTITION BY craftsman_name, craftsman_email, craftsman_address ORDER BY day) AS run
    FROM days
)
SELECT craftsman_name, craftsman_email, (row_number() OVER stays)::INT AS version, craftsman_address,
       min(day) AS valid_from, lead(min(day)) OVER stays AS valid_to, count(*) AS order_days
FROM runs GROUP BY craftsman_name, craftsman_email, craftsman_address, run
WINDOW stays AS (PARTITION BY craftsman_name, craftsman_email ORDER BY min(day))
