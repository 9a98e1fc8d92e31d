WITH counted AS ($refreshed_orders)
SELECT customer_id,
       CASE WHEN NOT $fits_datamart THEN 'reject' WHEN datamart_rows > 0 THEN 'update' ELSE 'insert' END AS action,
       CASE action WHEN 'reject' THEN 0 WHEN 'insert' THEN 1 ELSE datamart_rows END AS rows_written,
       report_period, count_order, customer_money
FROM ($latest_reports) JOIN (SELECT DISTINCT customer_id, datamart_rows FROM counted) USING (customer_id)
