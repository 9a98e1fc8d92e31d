SELECT order_id, f.product_id, f.craftsman_id, f.customer_id, order_created_date,
       buyer.customer_id IS NULL AS customer_missing, maker.craftsman_id IS NULL AS craftsman_missing,
       item.product_id IS NULL AS product_missing, product_price AS lost_money
FROM f_order f
LEFT JOIN d_customer buyer USING (customer_id)
LEFT JOIN d_craftsman maker USING (craftsman_id)
LEFT JOIN d_product item USING (product_id)
WHERE customer_missing OR craftsman_missing OR product_missing
