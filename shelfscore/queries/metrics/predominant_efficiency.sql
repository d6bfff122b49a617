WITH seen AS (
    SELECT sku, sku_efficiency, count(DISTINCT warehouse_id) AS sites
    FROM efficiency_month_fact
    WHERE month_start >= DATE '2025-04-01' AND sku_efficiency IS NOT NULL GROUP BY ALL
), classes AS (
    SELECT sku, first(sku_efficiency ORDER BY sites DESC, sku_efficiency) AS sku_class
    FROM seen GROUP BY ALL
), classed AS (
    SELECT *, if(is_listed, [month_start::VARCHAR, supplier_id, sku], NULL) AS listed_unit
    FROM efficiency_month_fact LEFT JOIN classes USING (sku)
), keyed AS (
    SELECT *, [supplier_id, principal_supplier_id, brand_owner_name, brand_name, level_one,
            level_two, level_three, front_facing_level_one, front_facing_level_two] AS dimensions,
        dimensions[owner_no] AS brand_sup, dimensions[level_no] AS entity_key
    FROM classed JOIN month_keys USING (month_start) WHERE in_rolling
)
SELECT global_entity_id, time_granularity, time_period,
    division_type, supplier_level, brand_sup, entity_key,
    count(DISTINCT listed_unit) AS sku_listed,
    count(DISTINCT listed_unit) FILTER (sku_age >= 90) AS sku_mature,
    count(DISTINCT listed_unit) FILTER (
        sku_age >= 90 AND sku_class = 'efficient_sku'
    ) AS efficient_movers,
    count(DISTINCT listed_unit) FILTER (
        sku_age >= 90 AND sku_class = 'slow_mover' AND round(new_availability, 3) >= 0.8
    ) AS slow_movers,
    count(DISTINCT listed_unit) FILTER (
        sku_age >= 90 AND sku_class = 'zero_mover' AND round(new_availability, 3) = 1
    ) AS zero_movers,
    count(DISTINCT listed_unit) FILTER (
        sku_age < 90 AND sku_class = 'efficient_sku'
    ) AS new_efficient_movers,
    count(DISTINCT listed_unit) FILTER (
        sku_age < 30 AND sku_class = 'slow_mover'
    ) AS new_slow_movers,
    count(DISTINCT listed_unit) FILTER (
        sku_age < 30 AND sku_class = 'zero_mover'
    ) AS new_zero_movers,
    sum(sold_items)::BIGINT AS sold_items,
    sum(gpv_eur)::DECIMAL(20, 2) AS gpv_eur
FROM keyed GROUP BY ALL
