WITH by_period AS (
    SELECT *, unnest([report_period, strftime(order_created_date, '%Y'), 'all']) AS period FROM ($dated_orders)
), by_type AS (
    SELECT *, unnest([true, false]) AS all_types FROM by_period
)
SELECT period, all_types, if(all_types, '', coalesce(product_type, 'unknown')) AS product_type,
       count(*) AS count_order, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (order_status = 'done') AS count_order_done,
       count(*) FILTER (order_status <> 'done') AS count_order_not_done,
       coalesce(sum(product_price), 0)::DECIMAL(25, 2) AS customer_money,
       round(coalesce(sum(product_price), 0) * 0.1, 2)::DECIMAL(25, 2) AS platform_money
FROM by_type GROUP BY ALL
