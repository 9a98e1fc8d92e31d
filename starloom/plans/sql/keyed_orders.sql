-- The source's distinct orders whose three natural keys are complete.
SELECT DISTINCT customer_name, customer_email, craftsman_name, craftsman_email,
       product_name, product_description, product_price, order_created_date, order_completion_date, order_status
FROM source_orders JOIN source_customers USING (customer_id)
WHERE customer_name || customer_email || craftsman_name || craftsman_email IS NOT NULL
  AND product_name || product_description || product_price IS NOT NULL
