WITH periods AS (
    SELECT DISTINCT month_start, time_granularity, time_period FROM month_keys WHERE in_whole_years
)
SELECT global_entity_id, time_granularity, time_period,
    count(DISTINCT analytical_customer_id) AS market_customers,
    count(DISTINCT order_id) AS market_orders
FROM completed_orders JOIN periods ON month_start = date_trunc('month', order_date)
GROUP BY ALL
