SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, craftsman_id))::INT AS position,
       craftsman_id, craftsman_name, count(*) AS count_order, sum(product_price)::DECIMAL(25, 2) AS money,
       count(*) / sum(count(*)) OVER (PARTITION BY customer_id) AS order_share
FROM ($orders) GROUP BY customer_id, craftsman_id, craftsman_name QUALIFY position <= 3
