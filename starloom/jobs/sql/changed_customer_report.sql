WITH counted AS (FROM ($refreshed_orders) WHERE datamart_rows > 0)
SELECT * RENAME (top_product_category AS top_product_type) FROM ($latest_reports)
