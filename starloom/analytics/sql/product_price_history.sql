WITH prices AS (
    SELECT product_name, product_description, product_price, min(product_id) AS product_id, count(order_id) AS orders,
           min(order_created_date) AS first_order, max(order_created_date) AS last_order
    FROM d_product LEFT JOIN f_order USING (product_id)
    WHERE product_name || product_description || product_price IS NOT NULL GROUP BY ALL
)
SELECT product_id, min(product_id) OVER (PARTITION BY product_name, product_description) AS article_id,
       (row_number() OVER versions)::INT AS version, product_price,
       product_price - lag(product_price) OVER versions AS price_change, orders, first_order, last_order
FROM prices
WINDOW versions AS (PARTITION BY product_name, product_description ORDER BY first_order NULLS LAST, product_id)
