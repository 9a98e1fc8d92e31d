WITH sold AS ($dated_orders),
months AS (
    SELECT craftsman_id, report_period, craftsman_name,
           count(*) AS count_order, count(DISTINCT customer_id) AS customers,
           sum(product_price)::DECIMAL(25, 2) AS order_money,
           round(sum(product_price) * 0.1, 2)::DECIMAL(25, 2) AS platform_money,
           (sum(product_price) - round(sum(product_price) * 0.1, 2))::DECIMAL(25, 2) AS craftsman_money,
           quantile_cont(days, 0.5)::DECIMAL(10, 1) AS median_time_order_completed,
           count(*) FILTER (order_status = 'done') AS count_order_done,
           count(*) FILTER (order_status <> 'done') AS count_order_not_done
    FROM sold GROUP BY ALL
), categories AS (
    SELECT DISTINCT ON (craftsman_id, report_period) craftsman_id, report_period, product_type AS top_product_category
    FROM sold WHERE product_type IS NOT NULL GROUP BY ALL ORDER BY count(*) DESC, product_type
)
FROM months LEFT JOIN categories USING (craftsman_id, report_period)
