SELECT order_id, customer_id, customer_name, customer_email, craftsman_id, craftsman_name,
       product_id, product_name, product_type, product_price, order_created_date, order_completion_date, order_status,
       days AS diff_order_date, report_period, changed_at
FROM ($orders)
