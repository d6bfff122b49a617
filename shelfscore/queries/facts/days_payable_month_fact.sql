WITH held AS (
    SELECT global_entity_id, sku, coalesce(supplier_id, '_unknown_') AS supplier_id,
        last_day(stock_month) AS month_end, date_trunc('quarter', stock_month) AS quarter_start,
        sum(stock_value_eur)::DECIMAL(20, 2) AS stock_value_eur,
        sum(cogs_monthly_eur)::DECIMAL(20, 2) AS cogs_monthly_eur
    FROM sku_store_months WHERE stock_month <= DATE '2026-04-30' GROUP BY ALL
), terms AS (
    SELECT global_entity_id, supplier_id, max(payment_days) AS payment_days
    FROM payment_term_days GROUP BY ALL
)
SELECT global_entity_id, sku,
    date_trunc('month', month_end)::DATE AS month_start,
    'Q' || quarter(month_end) || '-' || year(month_end) AS quarter_year,
    year(month_end)::INT AS ytd_year,
    least(last_day(month_end), DATE '2026-04-20') AS partition_month,
    held.supplier_id,
    coalesce(s.principal_supplier_id, '_unknown_') AS principal_supplier_id,
    coalesce(p.brand_owner_name, '_unknown_') AS brand_owner_name,
    coalesce(p.brand_name, '_unknown_') AS brand_name,
    coalesce(p.level_one, '_unknown_') AS level_one,
    coalesce(p.level_two, '_unknown_') AS level_two,
    coalesce(p.level_three, '_unknown_') AS level_three,
    coalesce(p.front_facing_level_one, '_unknown_') AS front_facing_level_one,
    coalesce(p.front_facing_level_two, '_unknown_') AS front_facing_level_two,
    stock_value_eur, cogs_monthly_eur, day(month_end)::INT AS days_in_month,
    date_diff('day', quarter_start, quarter_start + INTERVAL 3 MONTH)::INT AS days_in_quarter,
    payment_days
FROM held
LEFT JOIN terms USING (global_entity_id, supplier_id)
LEFT JOIN supplier_principals s USING (global_entity_id, supplier_id)
LEFT JOIN usual_products p USING (global_entity_id, sku)
