WITH timed AS (FROM ($orders) WHERE days IS NOT NULL)
SELECT craftsman_id, count(*) AS completed_orders, quantile_cont(days, 0.5)::DECIMAL(10, 1) AS median_days,
       round(quantile_cont(days, 0.9), 1)::DECIMAL(10, 1) AS p90_days,
       (quantile_cont(days, 0.5) - (SELECT quantile_cont(days, 0.5) FROM timed))::DECIMAL(10, 1) AS days_over_platform
FROM timed GROUP BY craftsman_id
