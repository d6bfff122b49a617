WITH keyed AS (
    SELECT *, [supplier_id, principal_supplier_id, brand_owner_name, brand_name, level_one,
            level_two, level_three, front_facing_level_one, front_facing_level_two] AS dimensions,
        dimensions[owner_no] AS brand_sup, dimensions[level_no] AS entity_key
    FROM days_payable_month_fact JOIN month_keys USING (month_start) WHERE in_classic
), totals AS (
    SELECT global_entity_id, time_granularity, time_period,
        division_type, supplier_level, brand_sup, entity_key,
        max(payment_days) AS payment_days,
        sum(stock_value_eur)::DECIMAL(20, 2) AS stock_value_eur,
        sum(cogs_monthly_eur)::DECIMAL(20, 2) AS cogs_monthly_eur,
        max(days_in_month) AS days_in_month,
        max(days_in_quarter) AS days_in_quarter
    FROM keyed GROUP BY ALL
)
SELECT *,
    stock_value_eur / nullif(cogs_monthly_eur
        / if(time_granularity = 'Monthly', days_in_month, days_in_quarter / 3), 0) AS doh,
    payment_days - doh AS dpo
FROM totals
