WITH sent AS (
    SELECT t.global_entity_id, coalesce(trim(country_name, ' '), '_unknown_') AS country_name,
        date_trunc('month', list_min(
            [s.modified_at FOR s IN status_history IF s.status = 'COMPLETED']))::DATE AS cost_month,
        unnest(products) AS item
    FROM store_transfers t JOIN warehouses w ON w.warehouse_id = src_warehouse_id
    WHERE is_distribution_center
), quantities AS (
    SELECT global_entity_id, country_name, cost_month, coalesce(item.sku, '_unknown_') AS sku,
        coalesce(sum(item.quantity), 0)::BIGINT AS inbound_qty
    FROM sent WHERE cost_month <= DATE '2026-04-30' GROUP BY ALL
), shares AS (
    SELECT *, inbound_qty / nullif(sum(inbound_qty) OVER (
        PARTITION BY global_entity_id, country_name, cost_month), 0) AS inbound_share
    FROM quantities
), costs AS (
    SELECT country_name, cost_month, sum(cost_eur) AS cost_eur, sum(cost_lc) AS cost_lc
    FROM cost_sheet_load GROUP BY ALL
)
SELECT global_entity_id, country_name, sku,
    date_trunc('month', cost_month)::DATE AS month_start,
    'Q' || quarter(cost_month) || '-' || year(cost_month) AS quarter_year,
    year(cost_month)::INT AS ytd_year,
    least(last_day(cost_month), DATE '2026-04-20') AS partition_month,
    coalesce(p.supplier_id, '_unknown_') AS supplier_id,
    coalesce(p.principal_supplier_id, '_unknown_') AS principal_supplier_id,
    coalesce(p.brand_owner_name, '_unknown_') AS brand_owner_name,
    coalesce(p.brand_name, '_unknown_') AS brand_name,
    coalesce(p.level_one, '_unknown_') AS level_one,
    coalesce(p.level_two, '_unknown_') AS level_two,
    coalesce(p.level_three, '_unknown_') AS level_three,
    coalesce(p.front_facing_level_one, '_unknown_') AS front_facing_level_one,
    coalesce(p.front_facing_level_two, '_unknown_') AS front_facing_level_two,
    inbound_qty, inbound_share,
    inbound_qty * cost_eur AS delivery_cost_eur, inbound_qty * cost_lc AS delivery_cost_lc
FROM shares
LEFT JOIN costs USING (country_name, cost_month)
LEFT JOIN sku_suppliers p USING (global_entity_id, sku)
