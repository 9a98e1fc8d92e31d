WITH repeated AS (
    SELECT *, datamart_rows * count(*) FILTER (in_delta) OVER (PARTITION BY customer_id) AS factor
    FROM ($flagged_orders)
)
SELECT customer_id, coalesce(report_period, 'undated') AS report_period, factor, count(*) AS count_order,
       coalesce(sum(product_price), 0)::DECIMAL(25, 2) AS customer_money, sum(factor)::BIGINT AS inflated_count,
       coalesce(sum(product_price::DECIMAL(38, 2) * factor), 0)::DECIMAL(38, 2) AS inflated_money
FROM repeated WHERE factor > 1 GROUP BY ALL
