WITH totals AS (
    SELECT load_date, report_period, count(*) AS count_order, count(DISTINCT customer_id) AS customers,
           coalesce(sum(product_price), 0)::DECIMAL(25, 2) AS customer_money
    FROM ($dated_orders) JOIN (SELECT DISTINCT load_dttm AS load_date FROM load_dates) ON load_dttm <= load_date
    GROUP BY ALL
)
SELECT *, count_order - lag(count_order, 1, 0) OVER (PARTITION BY report_period ORDER BY load_date) AS added_orders
FROM totals
