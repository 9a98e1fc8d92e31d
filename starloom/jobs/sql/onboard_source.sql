WITH offered AS ($offered_orders),
old AS (
    SELECT order_id, order_id AS previous_order_id, buyer.customer_name, buyer.customer_email, maker.craftsman_name,
           maker.craftsman_email, item.product_name, item.product_price,
           order_created_date, order_completion_date, order_status,
           if(offered.product_name IS NULL, f.load_dttm, TIMESTAMP '2024-07-08 03:00:00') AS load_dttm
    FROM f_order f
    LEFT JOIN offered
        USING (product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status)
    LEFT JOIN d_customer buyer USING (customer_id)
    LEFT JOIN d_craftsman maker USING (craftsman_id)
    LEFT JOIN d_product item USING (product_id)
)
FROM old
UNION ALL
SELECT NULL, NULL, customer_name, customer_email, craftsman_name, craftsman_email, product_name, product_price,
       order_created_date, order_completion_date, order_status, TIMESTAMP '2024-07-08 03:00:00'
FROM offered NATURAL ANTI JOIN f_order
