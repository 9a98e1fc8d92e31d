WITH RECURSIVE accounts AS (
    SELECT customer_id, customer_birthday,
           nullif(translate(trim(COLUMNS('customer_(name|email)'), ' '),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS "\1"
    FROM d_customer
), links AS (
    SELECT a.customer_id AS here, b.customer_id AS there FROM accounts a JOIN accounts b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (name, customer_birthday)
), reached(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT customer_id, there FROM reached JOIN links ON here = other_id
)
SELECT reached.customer_id, min(other_id) AS person_id, count(DISTINCT other_id) AS accounts,
       count(order_id) AS person_orders
FROM reached LEFT JOIN f_order ON f_order.customer_id = other_id GROUP BY ALL
