SELECT DISTINCT ON (craftsman_name, craftsman_email)
       craftsman_name, craftsman_address, craftsman_birthday, craftsman_email
FROM source_orders WHERE craftsman_name || craftsman_email IS NOT NULL
ORDER BY order_created_date DESC NULLS LAST, craftsman_address DESC NULLS LAST, craftsman_birthday DESC NULLS LAST
