WITH orders AS (
    SELECT o.*, won.customer_name IS NOT NULL AS merged,
           if(merged, TIMESTAMP '2024-07-08 03:00:00', customer_load) AS later_customer_load
    FROM ($flagged_orders) o LEFT JOIN ($winning_customers) won USING (customer_name, customer_email)
), first_run AS (
    WITH counted AS ($refreshed_orders) FROM ($latest_reports)
), first_log AS (
    SELECT coalesce(max(greatest(customer_load, craftsman_load, product_load))::DATE, DATE '2024-07-08') AS day
    FROM orders WHERE in_delta
), reported AS (
    SELECT customer_id FROM customer_report_datamart UNION SELECT customer_id FROM first_run WHERE $fits_datamart
), second_orders AS (
    -- A log that has run ahead of the merge does not hide it.
    SELECT *, greatest(load_dttm, later_customer_load, craftsman_load, product_load)
              > least(greatest(($watermark), (FROM first_log)), DATE '2024-07-08') AS in_second_delta,
           customer_id IN (FROM reported) AS is_reported
    FROM orders
), second_run AS (
    WITH counted AS (
        FROM second_orders
        QUALIFY in_second_delta OR (is_reported AND bool_or(in_second_delta) OVER (PARTITION BY customer_id))
    )
    FROM ($latest_reports)
), second_log AS (
    SELECT coalesce(max(greatest(later_customer_load, craftsman_load, product_load))::DATE, DATE '2024-07-08')
    FROM second_orders WHERE in_second_delta
)
SELECT 1 AS run, customer_id, customer_id IN (SELECT customer_id FROM customer_report_datamart) AS known,
       report_period, count_order, customer_money, (FROM first_log) AS logged_date
FROM first_run
UNION ALL
SELECT 2, customer_id, customer_id IN (FROM reported), report_period, count_order, customer_money, (FROM second_log)
FROM second_run
