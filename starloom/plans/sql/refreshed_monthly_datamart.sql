-- The datamart after every month of the changed customers has been published.
WITH counted AS (
    FROM ($flagged_orders) WHERE order_created_date IS NOT NULL
    QUALIFY bool_or(in_delta) OVER (PARTITION BY customer_id)
), fitting AS (FROM ($monthly_reports) WHERE $fits_datamart)
SELECT stored.id, fitting.* FROM fitting LEFT JOIN customer_report_datamart stored USING (customer_id, report_period)
UNION ALL
FROM customer_report_datamart ANTI JOIN fitting USING (customer_id, report_period)
