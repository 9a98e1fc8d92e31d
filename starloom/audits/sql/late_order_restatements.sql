WITH closed AS (
    SELECT *, load_dttm > ($watermark) AS late
    FROM ($dated_orders) WHERE report_period < strftime(($watermark), '%Y-%m')
)
SELECT report_period, count(*) FILTER (late) AS late_orders,
       count(DISTINCT customer_id) FILTER (late) AS late_customers,
       coalesce(sum(product_price) FILTER (late), 0)::DECIMAL(25, 2) AS late_money,
       coalesce(sum(product_price) FILTER (NOT late), 0)::DECIMAL(25, 2) AS earlier_money,
       (max(load_dttm::DATE - order_created_date) FILTER (late))::INT AS max_delay_days
FROM closed GROUP BY ALL HAVING late_orders > 0
