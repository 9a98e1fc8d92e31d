-- The source orders whose three members the warehouse has, in the fact's shape.
SELECT product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status
FROM ($offered_orders) WHERE product_id IS NOT NULL AND craftsman_id IS NOT NULL AND customer_id IS NOT NULL
