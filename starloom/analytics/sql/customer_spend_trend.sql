WITH bought AS ($dated_orders),
calendar AS (
    SELECT customer_id, strftime(unnest(generate_series(
        date_trunc('month', min(order_created_date)), date_trunc('month', max(order_created_date)), INTERVAL 1 MONTH
    )), '%Y-%m') AS report_period
    FROM bought GROUP BY customer_id
), months AS (
    SELECT customer_id, report_period, count(order_id) AS count_order,
           coalesce(sum(product_price), 0)::DECIMAL(25, 2) AS customer_money
    FROM calendar LEFT JOIN bought USING (customer_id, report_period) GROUP BY ALL
)
SELECT *, (customer_money - lag(customer_money) OVER by_month)::DECIMAL(26, 2) AS money_change,
       (sum(customer_money) OVER (by_month ROWS 2 PRECEDING))::DECIMAL(35, 2) AS money_3_months,
       (sum(customer_money) OVER by_month)::DECIMAL(35, 2) AS money_to_date
FROM months WINDOW by_month AS (PARTITION BY customer_id ORDER BY report_period)
