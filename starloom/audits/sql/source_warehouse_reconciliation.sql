WITH offered AS (FROM ($keyed_orders) WHERE order_created_date IS NOT NULL),
loaded AS (
    SELECT customer_name, customer_email, craftsman_name, craftsman_email,
           product_name, product_description, product_price, order_created_date, order_completion_date, order_status
    FROM ($dated_orders)
    WHERE customer_name || customer_email || craftsman_name || craftsman_email IS NOT NULL
      AND product_name || product_description || product_price IS NOT NULL
), placed AS (
    SELECT *, 'both' AS side FROM (FROM offered INTERSECT FROM loaded)
    UNION ALL SELECT *, 'source' FROM (FROM offered EXCEPT FROM loaded)
    UNION ALL SELECT *, 'warehouse' FROM (FROM loaded EXCEPT FROM offered)
)
SELECT strftime(order_created_date, '%Y-%m') AS report_period, count(*) FILTER (side = 'both') AS in_both,
       count(*) FILTER (side = 'source') AS source_only, count(*) FILTER (side = 'warehouse') AS warehouse_only,
       coalesce(sum(product_price) FILTER (side = 'source'), 0)::DECIMAL(25, 2) AS source_only_money
FROM placed GROUP BY ALL
