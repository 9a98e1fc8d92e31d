SELECT DISTINCT ON (customer_name, customer_email) customer_name, customer_address, customer_birthday, customer_email
FROM source_customers WHERE customer_name || customer_email IS NOT NULL
ORDER BY customer_id DESC NULLS LAST, customer_address DESC NULLS LAST, customer_birthday DESC NULLS LAST
