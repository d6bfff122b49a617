WITH keyed AS (
    SELECT *, [supplier_id, principal_supplier_id, brand_owner_name, brand_name, level_one,
            level_two, level_three, front_facing_level_one, front_facing_level_two] AS dimensions,
        dimensions[owner_no] AS brand_sup, dimensions[level_no] AS entity_key
    FROM shrinkage_month_fact JOIN month_keys USING (month_start) WHERE in_scorecard
), totals AS (
    SELECT global_entity_id, time_granularity, time_period,
        division_type, supplier_level, brand_sup, entity_key,
        sum(spoilage_value_eur)::DECIMAL(20, 2) AS spoilage_value_eur,
        sum(retail_revenue_eur)::DECIMAL(20, 2) AS retail_revenue_eur,
        sum(spoilage_value_lc)::DECIMAL(20, 2) AS spoilage_value_lc,
        sum(retail_revenue_lc)::DECIMAL(20, 2) AS retail_revenue_lc
    FROM keyed GROUP BY ALL
)
SELECT *,
    spoilage_value_eur::DOUBLE / nullif(retail_revenue_eur, 0) AS spoilage_rate
FROM totals
