WITH rates AS (
    SELECT global_entity_id, month_start, supplier_id, warehouse_id,
        count(DISTINCT sku) FILTER (sku_efficiency = 'efficient_sku')
        / nullif(count(DISTINCT sku) FILTER (sku_efficiency = 'efficient_sku'
            OR (sku_efficiency = 'slow_mover' AND round(new_availability, 3) >= 0.8)
            OR (sku_efficiency = 'zero_mover' AND round(new_availability, 3) = 1)), 0) AS rate
    FROM efficiency_month_fact WHERE is_listed AND sku_age >= 90 GROUP BY ALL
), rated AS (
    SELECT *, if(is_listed, [month_start::VARCHAR, supplier_id, sku], NULL) AS listed_unit
    FROM efficiency_month_fact
    LEFT JOIN rates USING (global_entity_id, month_start, supplier_id, warehouse_id)
), keyed AS (
    SELECT *, [supplier_id, principal_supplier_id, brand_owner_name, brand_name, level_one,
            level_two, level_three, front_facing_level_one, front_facing_level_two] AS dimensions,
        dimensions[owner_no] AS brand_sup, dimensions[level_no] AS entity_key
    FROM rated JOIN month_keys USING (month_start) WHERE in_whole_years
)
SELECT global_entity_id, time_granularity, time_period,
    division_type, supplier_level, brand_sup, entity_key,
    count(DISTINCT listed_unit) AS sku_listed,
    count(DISTINCT listed_unit) FILTER (sku_age >= 90) AS sku_mature,
    count(DISTINCT listed_unit) FILTER (sku_age BETWEEN 31 AND 89) AS sku_probation,
    count(DISTINCT listed_unit) FILTER (sku_age <= 30) AS sku_new,
    count(DISTINCT listed_unit) FILTER (
        sku_age >= 90 AND sku_efficiency = 'efficient_sku'
    ) AS efficient_movers,
    sum(gpv_eur)::DECIMAL(20, 2) AS gpv_eur,
    sum(availability_num) AS availability_num,
    sum(availability_den) AS availability_den,
    sum(gpv_eur * rate) AS weight_efficiency,
    count(DISTINCT listed_unit) FILTER (
        sku_age < 90 AND sku_efficiency = 'efficient_sku'
    ) AS new_efficient_movers,
    count(DISTINCT listed_unit) FILTER (
        sku_age < 30 AND sku_efficiency = 'slow_mover'
    ) AS new_slow_movers,
    count(DISTINCT listed_unit) FILTER (
        sku_age < 30 AND sku_efficiency = 'zero_mover'
    ) AS new_zero_movers,
    sum(sold_items)::BIGINT AS sold_items
FROM keyed GROUP BY ALL
