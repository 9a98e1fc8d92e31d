SELECT customer_id, product_type, count(*) AS count_product,
       (rank() OVER (PARTITION BY customer_id ORDER BY count(*) DESC))::INT AS category_rank,
       row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_type) = 1 AS is_top
FROM ($orders) WHERE product_type IS NOT NULL GROUP BY customer_id, product_type
