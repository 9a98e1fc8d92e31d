SELECT f.load_dttm::DATE AS load_date, count(*) AS fact_rows,
       count(*) FILTER (f.load_dttm::DATE - coalesce(f.order_completion_date, f.order_created_date) > 30) AS late_rows,
       count(*) - count(o.order_id) AS orphan_rows, coalesce(sum(product_price), 0)::DECIMAL(25, 2) AS money,
       min(f.order_created_date) AS oldest_order
FROM f_order f LEFT JOIN ($orders) o USING (order_id) GROUP BY ALL
