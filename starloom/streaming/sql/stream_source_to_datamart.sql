WITH added AS ($unseen_orders),
history AS (
    SELECT *, order_completion_date - order_created_date AS days FROM added
    UNION ALL BY NAME
    FROM ($orders) SEMI JOIN added USING (customer_id)
)
SELECT customer_name, customer_email, strftime(order_created_date, '%Y-%m') AS report_period, count(*) AS count_order,
       sum(product_price)::DECIMAL(25, 2) AS customer_money,
       quantile_cont(days, 0.5)::DECIMAL(10, 1) AS median_time_order_completed
FROM history WHERE order_created_date IS NOT NULL GROUP BY ALL
