SELECT global_entity_id, date_trunc('month', order_date)::DATE AS month_start,
    count(*) AS order_count, sum(greatest(len(order_items), 1))::BIGINT AS line_count,
    count(DISTINCT analytical_customer_id) AS customer_count,
    count(DISTINCT warehouse_id) AS warehouse_count,
    min(order_date) AS first_date, max(order_date) AS last_date,
    string_agg(DISTINCT country_code, ',' ORDER BY country_code) AS country_list
FROM completed_orders
GROUP BY GROUPING SETS ((global_entity_id, month_start), (global_entity_id))
