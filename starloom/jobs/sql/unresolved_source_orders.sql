WITH labelled AS (
    SELECT *, CASE
        WHEN customer_id IS NULL THEN 'no_customer_id'
        WHEN NOT EXISTS (FROM source_customers c WHERE c.customer_id = o.customer_id) THEN 'unknown_customer'
        WHEN NOT EXISTS (
            FROM source_customers c WHERE c.customer_id = o.customer_id AND customer_name || customer_email IS NOT NULL
        ) THEN 'incomplete_customer_key'
        WHEN craftsman_name || craftsman_email IS NULL THEN 'incomplete_craftsman_key'
        WHEN product_name || product_description || product_price IS NULL THEN 'incomplete_product_key'
    END AS reason
    FROM (SELECT *, count(*) AS copies FROM source_orders GROUP BY ALL) o
)
FROM labelled WHERE reason IS NOT NULL
