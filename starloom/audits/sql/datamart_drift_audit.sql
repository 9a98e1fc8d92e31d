WITH actual AS (
    SELECT customer_id, report_period, count(*) AS orders, sum(product_price) AS money FROM ($dated_orders) GROUP BY ALL
)
SELECT id, customer_id, report_period, coalesce(orders, 0) AS actual_orders,
       coalesce(money, 0)::DECIMAL(25, 2) AS actual_money, (customer_money - actual_money)::DECIMAL(26, 2) AS money_gap,
       CASE WHEN actual_orders = 0 THEN 'no_orders' WHEN actual_orders <> count_order THEN 'count_differs'
            WHEN money_gap <> 0 THEN 'money_differs' ELSE 'equal' END AS verdict,
       (m.customer_name, m.customer_address, m.customer_birthday, m.customer_email)
           IS DISTINCT FROM (d.customer_name, d.customer_address, d.customer_birthday, d.customer_email)
           AS attributes_stale,
       id > min(id) OVER (PARTITION BY customer_id, report_period) AS is_repeat
FROM customer_report_datamart m
LEFT JOIN actual USING (customer_id, report_period)
LEFT JOIN d_customer d USING (customer_id)
