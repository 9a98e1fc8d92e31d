SELECT load_dttm > ($watermark) AS order_changed, customer_load > ($watermark) AS customer_changed,
       craftsman_load > ($watermark) AS craftsman_changed, product_load > ($watermark) AS product_changed,
       count(*) AS orders, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (datamart_rows = 0) AS new_customers
FROM ($flagged_orders) GROUP BY 1, 2, 3, 4
