WITH listed AS (
    SELECT *, coalesce(avg_qty_sold, 0) AS q, coalesce(new_availability, 0) AS a,
        sku_age >= 90 AS is_mature
    FROM efficiency_month_fact WHERE is_listed
), keyed AS (
    SELECT *, [supplier_id, principal_supplier_id, brand_owner_name, brand_name, level_one,
            level_two, level_three, front_facing_level_one, front_facing_level_two] AS dimensions,
        dimensions[owner_no] AS brand_sup, dimensions[level_no] AS entity_key
    FROM listed JOIN month_keys USING (month_start) WHERE in_classic
), totals AS (
    SELECT global_entity_id, time_granularity, time_period,
        division_type, supplier_level, brand_sup, entity_key,
        count(DISTINCT sku) AS sku_listed,
        count(DISTINCT sku) FILTER (is_mature AND q = 0 AND a = 1) AS zero_movers,
        count(DISTINCT sku) FILTER (is_mature AND q = 0 AND a < 1) AS la_zero_movers,
        count(DISTINCT sku) FILTER (is_mature AND q > 0 AND q < 1 AND a >= 0.8) AS slow_movers,
        count(DISTINCT sku) FILTER (is_mature AND q > 0 AND q < 1 AND a < 0.8) AS la_slow_movers,
        count(DISTINCT sku) FILTER (is_mature AND q >= 1) AS efficient_movers,
        count(DISTINCT sku) FILTER (sku_age < 90 AND q >= 1) AS new_efficient_movers
    FROM keyed GROUP BY ALL
)
SELECT *,
    efficient_movers / nullif(efficient_movers + slow_movers + zero_movers, 0) AS efficiency,
    new_efficient_movers / sku_listed AS newness
FROM totals
