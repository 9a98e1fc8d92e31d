WITH offered AS ($offered_orders),
merged AS (
    SELECT customer_id, customer_name, customer_email, report_period, order_status, product_price
    FROM ($orders) SEMI JOIN source_customers USING (customer_name, customer_email)
    UNION ALL
    SELECT customer_id, customer_name, customer_email, strftime(order_created_date, '%Y-%m'),
           order_status, product_price
    FROM offered NATURAL ANTI JOIN f_order
)
SELECT DISTINCT ON (customer_id, customer_name, customer_email)
       customer_id AS previous_customer_id, customer_name, customer_email, report_period, count(*) AS count_order,
       count(*) FILTER (order_status = 'done') AS count_order_done,
       sum(product_price)::DECIMAL(25, 2) AS customer_money,
       round(sum(product_price) * 0.1, 2)::DECIMAL(25, 2) AS platform_money
FROM merged GROUP BY ALL ORDER BY report_period DESC NULLS LAST
