-- Each customer's report for the latest month of the orders in `counted`, with the category of all months.
WITH favourites AS (
    SELECT DISTINCT ON (customer_id) customer_id, product_type
    FROM counted WHERE product_type IS NOT NULL GROUP BY ALL ORDER BY count(*) DESC, product_type
)
SELECT DISTINCT ON (customer_id) report.* REPLACE (product_type AS top_product_category)
FROM ($monthly_reports) report LEFT JOIN favourites USING (customer_id)
ORDER BY report_period DESC NULLS LAST
