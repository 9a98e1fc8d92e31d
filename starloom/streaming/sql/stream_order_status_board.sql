WITH current AS (
    SELECT product_id, craftsman_id, customer_id, order_created_date, max(stage) AS stage
    FROM ($staged_facts) GROUP BY ALL
)
SELECT craftsman_id, count(*) FILTER (stage = 1) AS orders_created, count(*) FILTER (stage = 2) AS orders_in_progress,
       count(*) FILTER (stage = 3) AS orders_delivery, count(*) FILTER (stage = 4) AS orders_done,
       count(*) FILTER (stage = 0) AS orders_other, min(order_created_date) FILTER (stage IN (1, 2, 3)) AS oldest_open
FROM current GROUP BY ALL
