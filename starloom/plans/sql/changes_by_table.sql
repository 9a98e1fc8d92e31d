-- What a load that writes only real changes does to each table of the star.
WITH customers AS ($winning_customers), craftsmen AS ($winning_craftsmen), products AS ($winning_products),
counts(table_name, rows_inserted, rows_updated, rows_before) AS (
    SELECT 'd_customer',
           (SELECT count(*) FROM customers ANTI JOIN d_customer USING (customer_name, customer_email)),
           (SELECT count(*) FROM d_customer d JOIN customers s USING (customer_name, customer_email)
            WHERE (d.customer_address, d.customer_birthday) IS DISTINCT FROM (s.customer_address, s.customer_birthday)),
           (SELECT count(*) FROM d_customer)
    UNION ALL
    SELECT 'd_craftsman',
           (SELECT count(*) FROM craftsmen ANTI JOIN d_craftsman USING (craftsman_name, craftsman_email)),
           (SELECT count(*) FROM d_craftsman d JOIN craftsmen s USING (craftsman_name, craftsman_email)
            WHERE (d.craftsman_address, d.craftsman_birthday)
                  IS DISTINCT FROM (s.craftsman_address, s.craftsman_birthday)),
           (SELECT count(*) FROM d_craftsman)
    UNION ALL
    SELECT 'd_product',
           (SELECT count(*) FROM products ANTI JOIN d_product USING (product_name, product_description, product_price)),
           (SELECT count(*) FROM d_product d JOIN products s USING (product_name, product_description, product_price)
            WHERE d.product_type IS DISTINCT FROM s.product_type),
           (SELECT count(*) FROM d_product)
    UNION ALL
    SELECT 'f_order', (SELECT count(*) FROM ($unseen_orders)), 0, (SELECT count(*) FROM f_order)
)
SELECT table_name, rows_inserted, rows_updated, rows_before + rows_inserted AS rows_after FROM counts
