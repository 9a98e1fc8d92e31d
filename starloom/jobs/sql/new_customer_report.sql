WITH counted AS (FROM ($flagged_orders) WHERE in_delta AND datamart_rows = 0)
SELECT * RENAME (top_product_category AS top_product_type) FROM ($latest_reports)
