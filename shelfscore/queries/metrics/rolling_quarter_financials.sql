WITH shifted AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 YEAR)::DATE AS month_start)
    FROM financial_month_fact WHERE order_date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'
), keyed_ly AS (
    SELECT *, [supplier_id, principal_supplier_id, brand_owner_name, brand_name, level_one,
            level_two, level_three, front_facing_level_one, front_facing_level_two] AS dimensions,
        dimensions[owner_no] AS brand_sup, dimensions[level_no] AS entity_key
    FROM shifted JOIN month_keys USING (month_start) WHERE in_rolling
), ly AS (
    SELECT global_entity_id, time_granularity, time_period,
        division_type, supplier_level, brand_sup, entity_key, sum(net_sales_eur) AS sales
    FROM keyed_ly GROUP BY ALL
), keyed AS (
    SELECT *, [supplier_id, principal_supplier_id, brand_owner_name, brand_name, level_one,
            level_two, level_three, front_facing_level_one, front_facing_level_two] AS dimensions,
        dimensions[owner_no] AS brand_sup, dimensions[level_no] AS entity_key
    FROM financial_month_fact JOIN month_keys USING (month_start) WHERE in_rolling
), totals AS (
    SELECT global_entity_id, time_granularity, time_period,
        division_type, supplier_level, brand_sup, entity_key,
        coalesce(sum(net_sales_eur), 0)::DECIMAL(20, 2) AS net_sales_eur,
        coalesce(sum(net_sales_lc), 0)::DECIMAL(20, 2) AS net_sales_lc,
        coalesce(sum(cogs_lc), 0)::DECIMAL(20, 2) AS cogs_lc,
        coalesce(sum(funding_lc), 0)::DECIMAL(20, 2) AS funding_lc
    FROM keyed GROUP BY ALL
)
SELECT totals.*, coalesce(ly.sales, 0)::DECIMAL(20, 2) AS net_sales_ly_eur,
    coalesce(r.rebate, 0) AS rebate,
    (net_sales_eur - ly.sales)::DOUBLE / nullif(ly.sales, 0) AS yoy_growth_eur,
    (net_sales_lc + funding_lc - cogs_lc + coalesce(r.rebate, 0))::DOUBLE / nullif(net_sales_lc, 0)
        AS total_margin_lc
FROM totals
LEFT JOIN ly USING (
    global_entity_id, time_granularity, time_period,
    division_type, supplier_level, brand_sup, entity_key)
LEFT JOIN rebate_metrics r USING (
    global_entity_id, time_granularity, time_period,
    division_type, supplier_level, brand_sup, entity_key)
