WITH offered AS (
    SELECT DISTINCT customer_id AS source_customer_id, customer_name, customer_email, craftsman_name, craftsman_email,
           product_name, product_description, product_price, order_created_date, order_completion_date, order_status
    FROM source_orders LEFT JOIN source_customers USING (customer_id)
), labelled AS (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM d_customer WHERE customer_name = o.customer_name AND customer_email = o.customer_email)
            THEN 'customer'
        WHEN NOT EXISTS (
            FROM d_craftsman WHERE craftsman_name = o.craftsman_name AND craftsman_email = o.craftsman_email
        ) THEN 'craftsman'
        WHEN NOT EXISTS (
            FROM d_product WHERE product_name = o.product_name AND product_description = o.product_description
            AND product_price = o.product_price
        ) THEN 'product'
    END AS waited_for
    FROM offered o
)
-- The merges add every complete key, so only a null keeps an order waiting.
SELECT *, customer_name || customer_email || craftsman_name || craftsman_email
          || product_name || product_description || product_price IS NOT NULL AS released,
       NULL::BIGINT AS order_id
FROM labelled WHERE waited_for IS NOT NULL
