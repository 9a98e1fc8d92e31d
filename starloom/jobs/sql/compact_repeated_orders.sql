SELECT min(order_id) AS order_id, * EXCLUDE (order_id, load_dttm), max(load_dttm) AS load_dttm, count(*) AS copies
FROM f_order GROUP BY ALL
