SELECT customer_id, count(*) AS delta_orders, datamart_rows
FROM ($flagged_orders) WHERE in_delta AND datamart_rows > 0 GROUP BY ALL
