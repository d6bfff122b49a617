WITH booked AS (
    SELECT global_entity_id, warehouse_id, sku, supplier_id, max(stock_month) AS last_month
    FROM sku_store_months WHERE supplier_id IS NOT NULL GROUP BY ALL
)
SELECT *, 1 = rank() OVER (
    PARTITION BY global_entity_id, warehouse_id, sku ORDER BY last_month DESC) AS is_current
FROM booked
