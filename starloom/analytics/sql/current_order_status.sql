SELECT * EXCLUDE (load_dttm, stage), count(*) OVER one_order AS fact_rows,
       count(DISTINCT order_status) OVER one_order AS statuses
FROM ($staged_facts)
WINDOW one_order AS (PARTITION BY product_id, craftsman_id, customer_id, order_created_date)
QUALIFY row_number() OVER (one_order ORDER BY stage DESC, load_dttm DESC, order_id DESC) = 1
