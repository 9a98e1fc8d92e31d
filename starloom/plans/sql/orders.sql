-- The fact rows whose three members exist.
SELECT f.*, buyer.* EXCLUDE (customer_id, load_dttm), maker.* EXCLUDE (craftsman_id, load_dttm),
       item.* EXCLUDE (product_id, load_dttm),
       buyer.load_dttm AS customer_load, maker.load_dttm AS craftsman_load, item.load_dttm AS product_load,
       greatest(f.load_dttm, buyer.load_dttm, maker.load_dttm, item.load_dttm) AS changed_at,
       date_diff('day', order_created_date, order_completion_date)::INT AS days,
       strftime(order_created_date, '%Y-%m') AS report_period
FROM f_order f
JOIN d_customer buyer USING (customer_id)
JOIN d_craftsman maker USING (craftsman_id)
JOIN d_product item USING (product_id)
