WITH checks AS (
    SELECT order_id, order_status, unnest([
        ('no_created_date', order_created_date IS NULL),
        ('no_status', order_status IS NULL),
        ('unknown_status', order_status NOT IN ('created', 'in progress', 'delivery', 'done')),
        ('done_without_completion', order_status = 'done' AND order_completion_date IS NULL),
        ('completed_but_open',
         order_status IN ('created', 'in progress', 'delivery') AND order_completion_date IS NOT NULL),
        ('completed_before_created', order_completion_date < order_created_date),
        ('completed_after_load', order_completion_date > f.load_dttm::DATE),
        ('bad_price', item.product_id IS NOT NULL AND coalesce(product_price, 0) <= 0)
    ]) AS outcome
    FROM f_order f LEFT JOIN d_product item USING (product_id)
)
SELECT order_id, outcome[1] AS rule, order_status FROM checks WHERE outcome[2]
