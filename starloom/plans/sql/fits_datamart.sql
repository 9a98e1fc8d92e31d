-- True for a report that the datamart accepts.
coalesce(
    customer_name || customer_address || customer_birthday || customer_email IS NOT NULL
    AND top_product_category || report_period IS NOT NULL
    AND abs(customer_money) < 10_000_000_000_000
    AND abs(platform_money) < 100_000_000 AND abs(avg_price_order) < 100_000_000,
    false
)
