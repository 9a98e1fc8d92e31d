SELECT report_period, count(*) AS datamart_rows, count(DISTINCT customer_id) AS customers,
       sum(count_order)::BIGINT AS count_order, sum(customer_money)::DECIMAL(25, 2) AS customer_money
FROM ($refreshed_monthly_datamart) GROUP BY ALL
