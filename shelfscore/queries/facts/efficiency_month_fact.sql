SELECT global_entity_id, sku, s.warehouse_id,
    date_trunc('month', stock_month)::DATE AS month_start,
    'Q' || quarter(stock_month) || '-' || year(stock_month) AS quarter_year,
    year(stock_month)::INT AS ytd_year,
    least(last_day(stock_month), DATE '2026-04-20') AS partition_month,
    coalesce(own.supplier_id, usual.supplier_id, '_unknown_') AS supplier_id,
    coalesce(own.principal_supplier_id, usual.principal_supplier_id, '_unknown_')
        AS principal_supplier_id,
    coalesce(own.brand_owner_name, usual.brand_owner_name, '_unknown_') AS brand_owner_name,
    coalesce(own.brand_name, usual.brand_name, '_unknown_') AS brand_name,
    coalesce(own.level_one, usual.level_one, '_unknown_') AS level_one,
    coalesce(own.level_two, usual.level_two, '_unknown_') AS level_two,
    coalesce(own.level_three, usual.level_three, '_unknown_') AS level_three,
    coalesce(own.front_facing_level_one, usual.front_facing_level_one, '_unknown_')
        AS front_facing_level_one,
    coalesce(own.front_facing_level_two, usual.front_facing_level_two, '_unknown_')
        AS front_facing_level_two,
    is_listed, sku_age, sku_efficiency, avg_qty_sold, new_availability,
    available_weight * forecast_qty AS availability_num,
    total_weight * forecast_qty AS availability_den,
    sold_items, gpv_eur::DECIMAL(20, 2) AS gpv_eur
FROM sku_store_months s
LEFT JOIN product_master own USING (global_entity_id, sku, warehouse_id)
LEFT JOIN usual_products usual USING (global_entity_id, sku)
WHERE stock_month <= DATE '2026-04-30'
