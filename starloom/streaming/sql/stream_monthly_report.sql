WITH counted AS ($dated_orders)
SELECT customer_id, report_period, count_order, count_order_done, count_order_not_done, customer_money, platform_money,
       median_time_order_completed, top_product_category, top_craftsman_id
FROM ($monthly_reports)
