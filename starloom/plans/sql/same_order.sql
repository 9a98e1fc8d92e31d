-- True if the fact row `f` is the offered order `o`, null dates and statuses equalling null.
f.product_id = o.product_id AND f.craftsman_id = o.craftsman_id AND f.customer_id = o.customer_id
AND f.order_created_date IS NOT DISTINCT FROM o.order_created_date
AND f.order_completion_date IS NOT DISTINCT FROM o.order_completion_date
AND f.order_status IS NOT DISTINCT FROM o.order_status
