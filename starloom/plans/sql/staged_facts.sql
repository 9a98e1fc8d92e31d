-- The dated fact rows with the rank of their stage, 0 for an unknown one.
SELECT *, CASE order_status WHEN 'created' THEN 1 WHEN 'in progress' THEN 2 WHEN 'delivery' THEN 3 WHEN 'done' THEN 4
               ELSE 0 END AS stage
FROM f_order WHERE order_created_date IS NOT NULL
