SELECT order_id, line_no, global_entity_id, order_date, warehouse_id, sku, quantity_sold,
    net_sales_eur, cogs_eur, net_sales_lc, cogs_lc, supplier_id, principal_supplier_id,
    brand_owner_name, brand_name, level_one, level_two, level_three,
    front_facing_level_one, front_facing_level_two
FROM order_lines
