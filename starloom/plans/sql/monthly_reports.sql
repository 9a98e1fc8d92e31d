-- One report per customer and month of the orders in `counted`.
WITH months AS (
    SELECT customer_id, customer_name, customer_address, customer_birthday, customer_email, report_period,
           sum(product_price) AS money, (sum(product_price) * 100)::HUGEINT AS cents,
           count(product_price) AS priced, count(*) AS count_order, quantile_cont(days, 0.5) AS median_days,
           count(*) FILTER (order_status = 'created') AS count_order_created,
           count(*) FILTER (order_status = 'in progress') AS count_order_in_progress,
           count(*) FILTER (order_status = 'delivery') AS count_order_delivery,
           count(*) FILTER (order_status = 'done') AS count_order_done,
           count(*) FILTER (order_status <> 'done') AS count_order_not_done
    FROM counted GROUP BY ALL
), categories AS (
    SELECT DISTINCT ON (customer_id, report_period) customer_id, report_period, product_type
    FROM counted WHERE product_type IS NOT NULL GROUP BY ALL ORDER BY count(*) DESC, product_type
), craftsmen AS (
    SELECT DISTINCT ON (customer_id) customer_id, craftsman_id
    FROM counted GROUP BY ALL ORDER BY count(*) DESC, craftsman_id
)
SELECT customer_id, customer_name, customer_address, customer_birthday, customer_email,
       money::DECIMAL(25, 2) AS customer_money, round(money * 0.1, 2)::DECIMAL(25, 2) AS platform_money, count_order,
       (sign(cents) * ((2 * abs(cents) + priced) // (2 * priced)) * 0.01)::DECIMAL(15, 2) AS avg_price_order,
       median_days::DECIMAL(10, 1) AS median_time_order_completed,
       product_type AS top_product_category, craftsman_id AS top_craftsman_id,
       COLUMNS('^count_order_'), report_period
FROM months LEFT JOIN categories USING (customer_id, report_period) JOIN craftsmen USING (customer_id)
