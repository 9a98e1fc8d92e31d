WITH resolved AS ($resolved_orders)
SELECT order_id, order_id AS previous_id, if(order_id IS NULL, 'inserted', 'updated') AS action,
       o.*, TIMESTAMP '2024-07-08 03:00:00' AS load_dttm
FROM resolved o LEFT JOIN f_order f ON $same_order
UNION ALL BY NAME
SELECT *, order_id AS previous_id, 'kept' AS action FROM f_order f ANTI JOIN resolved o ON $same_order
