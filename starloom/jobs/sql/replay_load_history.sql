WITH counted AS ($dated_orders)
SELECT customer_id, report_period, count_order, customer_money, median_time_order_completed,
       top_craftsman_id, last_round
FROM ($monthly_reports)
JOIN (SELECT customer_id, year(max(load_dttm))::INT AS last_round FROM counted GROUP BY ALL) USING (customer_id)
