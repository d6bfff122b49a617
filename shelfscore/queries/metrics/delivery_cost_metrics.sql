WITH keyed AS (
    SELECT *, [supplier_id, principal_supplier_id, brand_owner_name, brand_name, level_one,
            level_two, level_three, front_facing_level_one, front_facing_level_two] AS dimensions,
        dimensions[owner_no] AS brand_sup, dimensions[level_no] AS entity_key
    FROM delivery_cost_month_fact JOIN month_keys USING (month_start) WHERE in_scorecard
)
SELECT global_entity_id, time_granularity, time_period,
    division_type, supplier_level, brand_sup, entity_key,
    sum(delivery_cost_eur) AS delivery_cost_eur,
    sum(delivery_cost_lc) AS delivery_cost_lc
FROM keyed GROUP BY ALL
