WITH fallback AS (
    SELECT * FROM fallback_suppliers
    QUALIFY 1 = row_number() OVER (
        PARTITION BY global_entity_id, sku ORDER BY updated_at DESC, supplier_id)
), purchased AS (
    SELECT global_entity_id, sku, warehouse_id FROM supplier_routes
    UNION
    SELECT global_entity_id, sku, NULL
    FROM fallback ANTI JOIN supplier_routes USING (global_entity_id, sku)
), sources AS (
    SELECT global_entity_id, sku, warehouse_id, supplier_id, updated_at, mapping_type,
        list_position(['direct_delivery', 'store_to_store', 'distr_center'], mapping_type) AS place
    FROM supplier_routes WHERE supplier_id IS NOT NULL
    UNION ALL
    SELECT global_entity_id, sku, warehouse_id, supplier_id, updated_at, 'missing_supplier', 4
    FROM purchased JOIN fallback USING (global_entity_id, sku)
    UNION ALL
    SELECT global_entity_id, sku, warehouse_id, supplier_id, updated_at, 'qc_catalog', 5
    FROM catalog_supplier_map
    UNION ALL
    SELECT *, '_unknown_', NULL, 'qc_catalog', 6 FROM purchased
), chosen AS (
    SELECT * FROM sources
    QUALIFY place = min(place) OVER (PARTITION BY global_entity_id, sku, warehouse_id)
), accounts AS (
    SELECT * FROM supplier_hierarchy
    QUALIFY account_id = min(account_id) OVER (PARTITION BY global_entity_id, supplier_id)
), descriptions AS (
    SELECT sku, max(COLUMNS('brand|level')) FROM catalog_supplier_map GROUP BY sku
), products AS (
    SELECT global_entity_id, sku, warehouse_id, supplier_id,
        coalesce(a.principal_supplier_id, '_unknown_') AS principal_supplier_id,
        coalesce(d.brand_owner_name, '_unknown_') AS brand_owner_name,
        coalesce(d.brand_name, '_unknown_') AS brand_name,
        coalesce(d.level_one, '_unknown_') AS level_one,
        coalesce(d.level_two, '_unknown_') AS level_two,
        coalesce(d.level_three, '_unknown_') AS level_three,
        coalesce(d.front_facing_level_one, '_unknown_') AS front_facing_level_one,
        coalesce(d.front_facing_level_two, '_unknown_') AS front_facing_level_two,
        coalesce(d.level_zero, '_unknown_') AS level_zero,
        coalesce(a.supplier_name, '_unknown_') AS supplier_name,
        coalesce(a.global_supplier_id, '_unknown_') AS global_supplier_id,
        mapping_type, updated_at
    FROM chosen
    LEFT JOIN accounts a USING (global_entity_id, supplier_id)
    LEFT JOIN descriptions d USING (sku)
)
SELECT *, p.supplier_id <> '_unknown_' AND EXISTS (
    SELECT 1 FROM products other
    WHERE other.global_entity_id = p.global_entity_id AND other.supplier_id <> p.supplier_id
        AND other.principal_supplier_id = p.supplier_id) AS is_parent_supplier
FROM products p
