SELECT global_entity_id, sku, warehouse_id,
    coalesce(p.supplier_id, b.supplier_id, '_unknown_') AS supplier_id,
    CASE WHEN p.supplier_id IS NOT NULL THEN 'warehouse'
        WHEN b.supplier_id IS NOT NULL THEN 'sku' ELSE 'none' END AS supplier_source,
    brand_owner_name, brand_name, level_one, level_two, level_three,
    coalesce(f.front_facing_level_one, '_unknown_') AS front_facing_level_one,
    coalesce(f.front_facing_level_two, '_unknown_') AS front_facing_level_two,
    level_zero, l.updated_at
FROM catalog_listings l
LEFT JOIN preferred_suppliers p USING (global_entity_id, sku, warehouse_id)
LEFT JOIN best_suppliers b USING (global_entity_id, sku)
LEFT JOIN front_facing_categories f USING (global_entity_id, sku)
JOIN brand_owners o ON o.pim_product_id IS NOT DISTINCT FROM l.pim_product_id
    AND o.raw_brand_name IS NOT DISTINCT FROM l.raw_brand_name
