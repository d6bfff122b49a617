WITH totals AS (
    SELECT global_entity_id, coalesce(sku, '_unknown_') AS sku,
        coalesce(supplier_id, '_unknown_') AS supplier_id, last_day(rebate_month) AS month_end,
        coalesce(sum(calc_gross_delivered), 0)::DECIMAL(20, 2) AS calc_gross_delivered,
        coalesce(sum(calc_gross_return), 0)::DECIMAL(20, 2) AS calc_gross_return,
        coalesce(sum(calc_net_delivered), 0)::DECIMAL(20, 2) AS calc_net_delivered,
        coalesce(sum(calc_net_return), 0)::DECIMAL(20, 2) AS calc_net_return,
        coalesce(sum(rebate), 0)::DECIMAL(20, 2) AS rebate,
        coalesce(sum(rebate) FILTER (trading_term_name <> 'Distribution Allowance'), 0)
            ::DECIMAL(20, 2) AS rebate_wo_allowance
    FROM rebate_lines
    WHERE rebate_month <= DATE '2026-04-30' AND trading_term_type <> 'Frontmargin'
    GROUP BY ALL
)
SELECT global_entity_id, sku,
    date_trunc('month', month_end)::DATE AS month_start,
    'Q' || quarter(month_end) || '-' || year(month_end) AS quarter_year,
    year(month_end)::INT AS ytd_year,
    least(last_day(month_end), DATE '2026-04-20') AS partition_month,
    totals.supplier_id,
    coalesce(p.principal_supplier_id, '_unknown_') AS principal_supplier_id,
    coalesce(p.brand_owner_name, '_unknown_') AS brand_owner_name,
    coalesce(p.brand_name, '_unknown_') AS brand_name,
    coalesce(p.level_one, '_unknown_') AS level_one,
    coalesce(p.level_two, '_unknown_') AS level_two,
    coalesce(p.level_three, '_unknown_') AS level_three,
    coalesce(p.front_facing_level_one, '_unknown_') AS front_facing_level_one,
    coalesce(p.front_facing_level_two, '_unknown_') AS front_facing_level_two,
    coalesce(p.supplier_id, '_unknown_') AS mapped_supplier_id,
    calc_gross_delivered, calc_gross_return, calc_net_delivered, calc_net_return,
    rebate, rebate_wo_allowance
FROM totals LEFT JOIN sku_suppliers p USING (global_entity_id, sku)
