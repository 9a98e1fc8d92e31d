WITH counted AS ($dated_orders)
FROM customer_report_datamart WHERE report_period NOT IN ('2023-10', '2023-11', '2023-12')
UNION ALL
SELECT NULL, * FROM ($monthly_reports) WHERE report_period IN ('2023-10', '2023-11', '2023-12') AND $fits_datamart
