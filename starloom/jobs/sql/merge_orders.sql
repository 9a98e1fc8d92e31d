WITH resolved AS ($resolved_orders)
SELECT order_id, order_id AS previous_id, if(order_id IS NULL, 'inserted', 'updated') AS action,
       resolved.*, TIMESTAMP '2024-07-08 03:00:00' AS load_dttm
FROM resolved NATURAL LEFT JOIN f_order
UNION ALL BY NAME
SELECT *, order_id AS previous_id, 'kept' AS action FROM f_order NATURAL ANTI JOIN resolved
