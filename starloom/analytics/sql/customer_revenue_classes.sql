WITH spenders AS (
    SELECT customer_id, sum(product_price)::DECIMAL(25, 2) AS customer_money
    FROM ($orders) WHERE order_status = 'done' GROUP BY ALL HAVING customer_money > 0
), ranked AS (
    SELECT *, row_number() OVER by_money AS position,
           (sum(customer_money) OVER by_money)::DECIMAL(35, 2) AS running_money, sum(customer_money) OVER () AS total
    FROM spenders WINDOW by_money AS (ORDER BY customer_money DESC, customer_id)
)
SELECT * EXCLUDE total, running_money / total AS running_share,
       CASE WHEN (running_money - customer_money) * 100 < total * 80 THEN 'A'
            WHEN (running_money - customer_money) * 100 < total * 95 THEN 'B' ELSE 'C' END AS revenue_class
FROM ranked
