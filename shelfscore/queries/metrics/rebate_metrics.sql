WITH keyed AS (
    SELECT *, [supplier_id, principal_supplier_id, brand_owner_name, brand_name, level_one,
            level_two, level_three, front_facing_level_one, front_facing_level_two] AS dimensions,
        dimensions[owner_no] AS brand_sup, dimensions[level_no] AS entity_key
    FROM rebate_month_fact JOIN month_keys USING (month_start) WHERE in_scorecard
)
SELECT global_entity_id, time_granularity, time_period,
    division_type, supplier_level, brand_sup, entity_key,
    sum(calc_gross_delivered)::DECIMAL(20, 2) AS calc_gross_delivered,
    sum(calc_gross_return)::DECIMAL(20, 2) AS calc_gross_return,
    sum(calc_net_delivered)::DECIMAL(20, 2) AS calc_net_delivered,
    sum(calc_net_return)::DECIMAL(20, 2) AS calc_net_return,
    sum(rebate)::DECIMAL(20, 2) AS rebate,
    sum(rebate_wo_allowance)::DECIMAL(20, 2) AS rebate_wo_allowance,
    sum(calc_net_delivered - calc_net_return)::DECIMAL(20, 2) AS net_purchase
FROM keyed GROUP BY ALL
