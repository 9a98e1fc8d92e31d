WITH nulls AS (
    SELECT 'd_customer' AS table_name, count(*) - count(COLUMNS('_id|load_dttm')) FROM d_customer
    UNION ALL BY NAME SELECT 'd_craftsman' AS table_name, count(*) - count(COLUMNS('_id|load_dttm')) FROM d_craftsman
    UNION ALL BY NAME SELECT 'd_product' AS table_name, count(*) - count(COLUMNS('_id|load_dttm')) FROM d_product
    UNION ALL BY NAME SELECT 'f_order' AS table_name, count(*) - count(COLUMNS('_id|load_dttm')) FROM f_order
    UNION ALL BY NAME SELECT 'load_dates' AS table_name, count(*) - count(COLUMNS(*)) FROM load_dates
    UNION ALL BY NAME
    SELECT 'customer_report_datamart' AS table_name, count(*) - count(COLUMNS(* EXCLUDE median_time_order_completed))
    FROM customer_report_datamart
)
SELECT table_name, column_name, 'not_null' AS rule, violations
FROM nulls UNPIVOT (violations FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL SELECT 'd_customer', 'customer_id', 'unique', count(customer_id) - count(DISTINCT customer_id) FROM d_customer
UNION ALL
SELECT 'd_craftsman', 'craftsman_id', 'unique', count(craftsman_id) - count(DISTINCT craftsman_id) FROM d_craftsman
UNION ALL SELECT 'd_product', 'product_id', 'unique', count(product_id) - count(DISTINCT product_id) FROM d_product
UNION ALL SELECT 'f_order', 'order_id', 'unique', count(order_id) - count(DISTINCT order_id) FROM f_order
UNION ALL SELECT 'load_dates', 'id', 'unique', count(id) - count(DISTINCT id) FROM load_dates
UNION ALL
SELECT 'customer_report_datamart', 'id', 'unique', count(id) - count(DISTINCT id) FROM customer_report_datamart
UNION ALL
SELECT 'f_order', 'customer_id', 'foreign_key', count(customer_id) FROM f_order ANTI JOIN d_customer USING (customer_id)
UNION ALL
SELECT 'f_order', 'craftsman_id', 'foreign_key', count(craftsman_id)
FROM f_order ANTI JOIN d_craftsman USING (craftsman_id)
UNION ALL
SELECT 'f_order', 'product_id', 'foreign_key', count(product_id) FROM f_order ANTI JOIN d_product USING (product_id)
UNION ALL
SELECT 'customer_report_datamart', 'customer_id', 'foreign_key', count(customer_id)
FROM customer_report_datamart ANTI JOIN d_customer USING (customer_id)
UNION ALL
SELECT 'customer_report_datamart', 'top_craftsman_id', 'foreign_key', count(top_craftsman_id)
FROM customer_report_datamart ANTI JOIN d_craftsman ON craftsman_id = top_craftsman_id
