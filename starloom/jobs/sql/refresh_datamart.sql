WITH counted AS ($refreshed_orders), fitting AS (FROM ($latest_reports) WHERE $fits_datamart)
SELECT stored.id, fitting.* FROM fitting LEFT JOIN customer_report_datamart stored USING (customer_id)
UNION ALL
FROM customer_report_datamart ANTI JOIN fitting USING (customer_id)
