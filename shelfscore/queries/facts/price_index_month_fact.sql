SELECT DISTINCT global_entity_id, sku,
    date_trunc('month', stamp_week)::DATE AS month_start,
    'Q' || quarter(stamp_week) || '-' || year(stamp_week) AS quarter_year,
    year(stamp_week)::INT AS ytd_year,
    least(last_day(stamp_week), DATE '2026-04-20') AS partition_month,
    coalesce(p.supplier_id, '_unknown_') AS supplier_id,
    coalesce(p.principal_supplier_id, '_unknown_') AS principal_supplier_id,
    coalesce(p.brand_owner_name, '_unknown_') AS brand_owner_name,
    coalesce(p.brand_name, '_unknown_') AS brand_name,
    coalesce(p.level_one, '_unknown_') AS level_one,
    coalesce(p.level_two, '_unknown_') AS level_two,
    coalesce(p.level_three, '_unknown_') AS level_three,
    coalesce(p.front_facing_level_one, '_unknown_') AS front_facing_level_one,
    coalesce(p.front_facing_level_two, '_unknown_') AS front_facing_level_two,
    median_bp_index, sku_gpv_eur::DECIMAL(20, 2) AS sku_gpv_eur
FROM price_benchmarks LEFT JOIN sku_suppliers p USING (global_entity_id, sku)
WHERE stamp_week <= DATE '2026-04-20'
