WITH keyed AS (
    SELECT *, [supplier_id, principal_supplier_id, brand_owner_name, brand_name, level_one,
            level_two, level_three, front_facing_level_one, front_facing_level_two] AS dimensions,
        dimensions[owner_no] AS brand_sup, dimensions[level_no] AS entity_key
    FROM price_index_month_fact JOIN month_keys USING (month_start) WHERE in_classic
), totals AS (
    SELECT global_entity_id, time_granularity, time_period,
        division_type, supplier_level, brand_sup, entity_key,
        sum(median_bp_index * sku_gpv_eur) AS price_index_numerator,
        sum(sku_gpv_eur)::DECIMAL(20, 2) AS price_index_weight
    FROM keyed GROUP BY ALL
)
SELECT *,
    price_index_numerator / nullif(price_index_weight, 0) AS price_index
FROM totals
