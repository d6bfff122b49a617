WITH entries AS (
    SELECT po_order_id, unnest(products_purchased) AS line FROM purchase_orders
), lines AS (
    SELECT po_order_id, coalesce(line.sku, '_unknown_') AS sku,
        coalesce(sum(line.demanded_qty), 0)::BIGINT AS demanded_qty,
        coalesce(sum(list_sum([r.received_qty FOR r IN line.receiving])), 0)::BIGINT AS received_qty
    FROM entries GROUP BY ALL
)
SELECT po_order_id, sku, global_entity_id, warehouse_id, create_date,
    date_trunc('month', create_date)::DATE AS month_start,
    'Q' || quarter(create_date) || '-' || year(create_date) AS quarter_year,
    year(create_date)::INT AS ytd_year,
    least(last_day(create_date), DATE '2026-04-20') AS partition_month,
    coalesce(o.supplier_id, '_unknown_') AS supplier_id,
    coalesce(p.principal_supplier_id, '_unknown_') AS principal_supplier_id,
    coalesce(p.brand_owner_name, '_unknown_') AS brand_owner_name,
    coalesce(p.brand_name, '_unknown_') AS brand_name,
    coalesce(p.level_one, '_unknown_') AS level_one,
    coalesce(p.level_two, '_unknown_') AS level_two,
    coalesce(p.level_three, '_unknown_') AS level_three,
    coalesce(p.front_facing_level_one, '_unknown_') AS front_facing_level_one,
    coalesce(p.front_facing_level_two, '_unknown_') AS front_facing_level_two,
    created_by, order_status, cancel_reason, order_received_on_time,
    if(global_entity_id IN ('KB_XA', 'KB_XB'), (created_by = 'Demand Planner') IS TRUE, true)
        AS is_compliant,
    demanded_qty, received_qty
FROM lines JOIN purchase_orders o USING (po_order_id)
LEFT JOIN product_master p USING (global_entity_id, sku, warehouse_id)
WHERE create_date <= DATE '2026-04-20'
