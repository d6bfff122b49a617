SELECT order_id, line_no, global_entity_id, order_date, l.warehouse_id, analytical_customer_id,
    sku, quantity_sold, is_returned, is_partial,
    net_sales_eur, cogs_eur, funding_eur, promo_sales_eur, discount_eur,
    net_sales_lc, cogs_lc, funding_lc, promo_sales_lc, discount_lc,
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
    coalesce(own.supplier_name, usual.supplier_name, '_unknown_') AS supplier_name,
    coalesce(own.mapping_type, usual.mapping_type, 'qc_catalog') AS mapping_type,
    least(last_day(order_date), DATE '2026-04-20') AS partition_month
FROM order_line_values l
LEFT JOIN product_master own USING (global_entity_id, sku, warehouse_id)
LEFT JOIN usual_products usual USING (global_entity_id, sku)
