WITH supplied AS (
    SELECT s.global_entity_id, date_trunc('month', stock_month)::DATE AS month_start,
        available_weight, total_weight, forecast_qty,
        [r.supplier_id, o.principal_supplier_id, brand_owner_name, brand_name,
            level_one, level_two, level_three] AS found
    FROM sku_store_months s
    LEFT JOIN recent_suppliers r USING (global_entity_id, sku, warehouse_id)
    LEFT JOIN usual_products p USING (global_entity_id, sku)
    LEFT JOIN supplier_principals o ON o.global_entity_id = s.global_entity_id
        AND o.supplier_id = coalesce(r.supplier_id, '_unknown_')
), keyed AS (
    SELECT *, [coalesce(d, '_unknown_') FOR d IN found] AS dimensions,
        dimensions[owner_no] AS brand_sup, dimensions[level_no] AS entity_key
    FROM supplied JOIN month_keys USING (month_start) WHERE in_classic
), totals AS (
    SELECT global_entity_id, time_granularity, time_period,
        division_type, supplier_level, brand_sup, entity_key,
        sum(available_weight * forecast_qty) AS availability_num,
        nullif(sum(total_weight * forecast_qty), 0) AS availability_den
    FROM keyed GROUP BY ALL
)
SELECT *,
    availability_num / availability_den AS availability
FROM totals
