FROM ($orders) WHERE order_created_date IS NOT NULL
