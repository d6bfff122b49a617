WITH site_countries AS (
    SELECT global_entity_id, min(country_code) AS country_code FROM warehouses GROUP BY ALL
), booked AS (
    SELECT DISTINCT global_entity_id, country_code, coalesce(sku, '_unknown_') AS sku,
        coalesce(supplier_id, '_unknown_') AS supplier_id,
        date_trunc('month', rebate_month)::DATE AS month_start
    FROM rebate_lines WHERE trading_term_type <> 'Frontmargin'
), loaded(table_name, global_entity_id, country_code, sku, supplier_id, customer, month) AS (
    SELECT 'order_lines', l.global_entity_id, country_code, sku, supplier_id,
        l.analytical_customer_id, partition_month
    FROM order_lines l JOIN completed_orders USING (order_id)
    UNION ALL
    SELECT 'product_master', global_entity_id, country_code, sku, supplier_id, NULL, NULL
    FROM product_master JOIN site_countries USING (global_entity_id)
    UNION ALL
    SELECT 'purchase_order_month_fact', f.global_entity_id, country_code, sku, f.supplier_id, NULL,
        partition_month
    FROM purchase_order_month_fact f JOIN purchase_orders USING (po_order_id)
    UNION ALL
    SELECT 'rebate_month_fact', global_entity_id, country_code, sku, supplier_id, NULL,
        partition_month
    FROM rebate_month_fact JOIN booked USING (global_entity_id, sku, supplier_id, month_start)
)
SELECT table_name, global_entity_id, country_code, count(*) AS row_count,
    count(DISTINCT sku) AS sku_count, count(DISTINCT supplier_id) AS supplier_count,
    if(table_name = 'order_lines', count(DISTINCT customer), NULL) AS customer_count,
    if(table_name = 'product_master', NULL, count(DISTINCT month)) AS month_count
FROM loaded
WHERE regexp_matches(global_entity_id, '^(KB|ZP|RQ)_') AND regexp_matches(country_code, 'xa|xc|xd|xe')
GROUP BY table_name, global_entity_id, country_code
