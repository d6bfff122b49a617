-- Ninety days before the second and third run fall in November 2025 and January 2026.
WITH covered AS (
    SELECT order_id, ingested_at,
        CASE WHEN order_date >= DATE '2026-01-01' THEN DATE '2026-04-20'
            WHEN order_date >= DATE '2025-11-01' THEN DATE '2026-02-20'
            ELSE DATE '2025-12-20' END AS loaded_on
    FROM completed_orders
)
SELECT global_entity_id, date_trunc('month', order_date)::DATE AS month_start,
    least(last_day(order_date), DATE '2026-04-20') AS partition_month, loaded_on,
    count(DISTINCT order_id) AS order_count, count(*) AS line_count,
    coalesce(sum(net_sales_eur), 0)::DECIMAL(20, 2) AS net_sales_eur
FROM order_line_values JOIN covered USING (order_id)
WHERE ingested_at::DATE <= loaded_on
GROUP BY ALL
