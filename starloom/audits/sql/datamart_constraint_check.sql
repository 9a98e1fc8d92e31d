WITH counted AS (SELECT * REPLACE (coalesce(report_period, 'undated') AS report_period) FROM ($orders)),
checks AS (
    SELECT customer_id, report_period, unnest([
        ('customer_name', 'null', customer_name IS NULL),
        ('customer_address', 'null', customer_address IS NULL),
        ('customer_birthday', 'null', customer_birthday IS NULL),
        ('customer_email', 'null', customer_email IS NULL),
        ('report_period', 'null', report_period = 'undated'),
        ('top_product_category', 'null', top_product_category IS NULL),
        ('customer_money', 'null', customer_money IS NULL),
        ('platform_money', 'null', platform_money IS NULL),
        ('avg_price_order', 'null', avg_price_order IS NULL),
        ('customer_money', 'overflow', abs(customer_money) >= 10_000_000_000_000),
        ('platform_money', 'overflow', abs(platform_money) >= 100_000_000),
        ('avg_price_order', 'overflow', abs(avg_price_order) >= 100_000_000)
    ]) AS rule
    FROM ($monthly_reports)
)
SELECT customer_id, report_period, rule[1] AS column_name, rule[2] AS violation FROM checks WHERE rule[3]
