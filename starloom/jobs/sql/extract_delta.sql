SELECT customer_id, customer_name, customer_address, customer_birthday, customer_email, order_id,
       product_id, product_price, product_type, days AS diff_order_date, order_status, craftsman_id, report_period,
       (SELECT min(id) FROM customer_report_datamart m WHERE m.customer_id = o.customer_id) AS exist_customer_id,
       craftsman_load AS craftsman_load_dttm, customer_load AS customer_load_dttm, product_load AS products_load_dttm
FROM ($flagged_orders) o WHERE in_delta
