SELECT product_type, report_period, (row_number() OVER chart)::INT AS position, product_id, product_name,
       sum(product_price)::DECIMAL(25, 2) AS money, count(*) AS count_order, count(DISTINCT customer_id) AS customers
FROM ($dated_orders) WHERE product_type || product_price IS NOT NULL
GROUP BY product_type, report_period, product_id, product_name
WINDOW chart AS (PARTITION BY product_type, report_period ORDER BY sum(product_price) DESC, count(*) DESC, product_id)
QUALIFY position <= 5
