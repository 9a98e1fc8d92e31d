WITH bought AS (
    SELECT *, min(order_created_date) OVER (PARTITION BY customer_id) AS first_order FROM ($dated_orders)
), cells AS (
    SELECT strftime(first_order, '%Y-%m') AS cohort,
           date_diff('month', first_order, order_created_date)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers,
           coalesce(sum(product_price), 0)::DECIMAL(25, 2) AS customer_money
    FROM bought GROUP BY ALL
), cohorts AS (
    SELECT strftime(first_order, '%Y-%m') AS cohort, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY ALL
)
SELECT cohort, months_since, cohort_size, active_customers, active_customers / cohort_size AS retention, customer_money
FROM cells JOIN cohorts USING (cohort)
