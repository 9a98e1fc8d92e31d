SELECT customer_id, count(*) AS orders, count(*) FILTER (in_delta) AS delta_orders,
       coalesce(sum(product_price) FILTER (NOT in_delta), 0)::DECIMAL(25, 2) AS missed_money,
       CASE WHEN bool_and(in_delta) THEN 'all' WHEN bool_or(in_delta) THEN 'some' ELSE 'none' END AS coverage
FROM ($flagged_orders) WHERE datamart_rows = 0 GROUP BY customer_id
