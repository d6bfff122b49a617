WITH shifted AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 YEAR)::DATE AS month_start)
    FROM financial_month_fact WHERE month_start BETWEEN DATE '2024-01-01' AND DATE '2025-04-19'
), keyed AS (
    SELECT *, [supplier_id, principal_supplier_id, brand_owner_name, brand_name, level_one,
            level_two, level_three, front_facing_level_one, front_facing_level_two] AS dimensions,
        dimensions[owner_no] AS brand_sup, dimensions[level_no] AS entity_key
    FROM shifted JOIN month_keys USING (month_start) WHERE in_master_levels
)
SELECT global_entity_id, time_granularity, time_period,
    division_type, supplier_level, brand_sup, entity_key,
    coalesce(sum(net_sales_eur), 0)::DECIMAL(20, 2) AS net_sales_ly_eur,
    coalesce(sum(cogs_eur), 0)::DECIMAL(20, 2) AS cogs_ly_eur,
    coalesce(sum(net_sales_eur) - sum(cogs_eur), 0)::DECIMAL(20, 2) AS front_margin_ly_eur,
    coalesce(sum(net_sales_lc), 0)::DECIMAL(20, 2) AS net_sales_ly_lc,
    coalesce(sum(cogs_lc), 0)::DECIMAL(20, 2) AS cogs_ly_lc,
    coalesce(sum(net_sales_lc) - sum(cogs_lc), 0)::DECIMAL(20, 2) AS front_margin_ly_lc
FROM keyed GROUP BY ALL
