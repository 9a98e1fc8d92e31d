SELECT ($watermark) AS previous_watermark, count(*) AS delta_orders,
       coalesce(max(craftsman_load), TIMESTAMP '2024-07-08 03:00:00') AS max_craftsman_load,
       coalesce(max(customer_load), TIMESTAMP '2024-07-08 03:00:00') AS max_customer_load,
       coalesce(max(product_load), TIMESTAMP '2024-07-08 03:00:00') AS max_product_load,
       greatest(max_craftsman_load, max_customer_load, max_product_load)::DATE AS new_load_date,
       (SELECT count(*) + 1 FROM load_dates) AS log_rows
FROM ($orders) WHERE changed_at > ($watermark)
