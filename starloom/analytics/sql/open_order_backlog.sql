WITH spans AS (
    SELECT product_id, craftsman_id, customer_id, order_created_date AS opens,
           coalesce(min(order_completion_date), DATE 'infinity') AS closes
    FROM f_order GROUP BY ALL
), days AS (
    SELECT unnest(generate_series(DATE '2021-01-01', DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS backlog_date
)
SELECT backlog_date, coalesce(product_type, 'unknown') AS product_type, count(*) AS open_orders,
       coalesce(sum(product_price), 0)::DECIMAL(25, 2) AS open_money
FROM spans JOIN d_product USING (product_id) JOIN days ON opens <= backlog_date AND backlog_date < closes
GROUP BY ALL
