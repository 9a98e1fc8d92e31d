SELECT NULL::BIGINT AS order_id, * EXCLUDE (customer_id, craftsman_id, product_id) FROM ($unseen_orders)
