WITH loaded AS (
    SELECT 'f_order' AS table_name, load_dttm FROM f_order
    UNION ALL SELECT 'd_customer', load_dttm FROM d_customer
    UNION ALL SELECT 'd_craftsman', load_dttm FROM d_craftsman
    UNION ALL SELECT 'd_product', load_dttm FROM d_product
), bounded AS (
    SELECT *, (SELECT max(log.load_dttm) FROM load_dates log WHERE log.load_dttm < loaded.load_dttm) AS bound
    FROM loaded
)
SELECT table_name, coalesce(bound, DATE '1900-01-01') AS after_date,
       count(*) AS row_count, count(DISTINCT load_dttm) AS loads, max(load_dttm) AS last_load
FROM bounded GROUP BY ALL
