WITH reached AS (
    SELECT global_entity_id, max(month(month_start)) AS latest_month
    FROM financial_month_fact WHERE ytd_year = 2026 GROUP BY ALL
), shifted AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 YEAR)::DATE AS month_start)
    FROM financial_month_fact JOIN reached USING (global_entity_id)
    WHERE ytd_year = 2025 AND month(month_start) <= latest_month
), keyed AS (
    SELECT *, [supplier_id, principal_supplier_id, brand_owner_name, brand_name, level_one,
            level_two, level_three, front_facing_level_one, front_facing_level_two] AS dimensions,
        dimensions[owner_no] AS brand_sup, dimensions[level_no] AS entity_key
    FROM shifted JOIN month_keys USING (month_start) WHERE in_scorecard
)
SELECT global_entity_id, time_granularity, time_period,
    division_type, supplier_level, brand_sup, entity_key,
    coalesce(sum(net_sales_eur), 0)::DECIMAL(20, 2) AS net_sales_ly_eur,
    coalesce(sum(net_sales_lc), 0)::DECIMAL(20, 2) AS net_sales_ly_lc
FROM keyed GROUP BY ALL
