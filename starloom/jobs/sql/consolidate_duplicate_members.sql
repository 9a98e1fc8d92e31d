WITH repointed AS (
    SELECT order_id,
           coalesce((
               SELECT min(twin.product_id)
               FROM d_product own JOIN d_product twin USING (product_name, product_description, product_price)
               WHERE own.product_id = f.product_id
           ), f.product_id) AS product_id,
           coalesce((
               SELECT min(twin.craftsman_id)
               FROM d_craftsman own JOIN d_craftsman twin USING (craftsman_name, craftsman_email)
               WHERE own.craftsman_id = f.craftsman_id
           ), f.craftsman_id) AS craftsman_id,
           coalesce((
               SELECT min(twin.customer_id)
               FROM d_customer own JOIN d_customer twin USING (customer_name, customer_email)
               WHERE own.customer_id = f.customer_id
           ), f.customer_id) AS customer_id,
           f.product_id AS old_product_id, f.craftsman_id AS old_craftsman_id, f.customer_id AS old_customer_id
    FROM f_order f
)
FROM repointed WHERE product_id <> old_product_id OR craftsman_id <> old_craftsman_id OR customer_id <> old_customer_id
