$resolved_orders
