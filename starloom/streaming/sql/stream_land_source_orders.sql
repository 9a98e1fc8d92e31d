SELECT DISTINCT *,
       customer_id || craftsman_name || craftsman_email || product_name || product_description || product_price
           IS NOT NULL AS accepted
FROM source_orders
