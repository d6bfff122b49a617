WITH keyed AS (
    SELECT *, [supplier_id, principal_supplier_id, brand_owner_name, brand_name, level_one,
            level_two, level_three] AS dimensions,
        dimensions[owner_no] AS brand_sup, dimensions[level_no] AS entity_key
    FROM efficiency_month_fact JOIN month_keys USING (month_start) WHERE in_classic AND is_listed
), totals AS (
    SELECT global_entity_id, time_granularity, time_period,
        division_type, supplier_level, brand_sup, entity_key,
        count(DISTINCT sku) FILTER (sku_age >= 90) AS sku_mature,
        count(DISTINCT sku) FILTER (sku_age BETWEEN 31 AND 89) AS sku_probation,
        count(DISTINCT sku) FILTER (sku_age <= 30) AS sku_new,
        count(DISTINCT sku) FILTER (sku_age < 30 AND coalesce(avg_qty_sold, 0) = 0)
            AS new_zero_movers,
        count(DISTINCT sku) FILTER (sku_age < 30 AND avg_qty_sold < 1) AS new_slow_movers,
        sum(sold_items)::BIGINT AS sold_items,
        sum(gpv_eur)::DECIMAL(20, 2) AS gpv_eur
    FROM keyed GROUP BY ALL
)
SELECT totals.*, efficiency * gpv_eur AS weight_efficiency, newness * gpv_eur AS weight_newness
FROM totals NATURAL JOIN mover_classes
