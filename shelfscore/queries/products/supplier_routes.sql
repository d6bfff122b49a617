WITH last_at_dcs AS (
    SELECT * FROM named_receipts SEMI JOIN active_distribution_centres USING (warehouse_id)
    QUALIFY 1 = rank() OVER (PARTITION BY global_entity_id, sku ORDER BY created_localtime_at DESC)
), candidates AS (
    SELECT global_entity_id, sku, warehouse_id, 'direct_delivery' AS mapping_type, supplier_id,
        created_localtime_at::DATE AS updated_at
    FROM named_receipts
    QUALIFY 1 = rank() OVER (
        PARTITION BY global_entity_id, warehouse_id, supplier_id ORDER BY created_localtime_at DESC)
    UNION ALL
    SELECT global_entity_id, sku, dest_warehouse_id, 'distr_center', supplier_id,
        created_localtime_at::DATE
    FROM latest_transfers JOIN last_at_dcs USING (global_entity_id, sku) WHERE from_dc
), first_hand AS (
    SELECT * FROM candidates
    QUALIFY 1 = row_number() OVER (
        PARTITION BY global_entity_id, sku, warehouse_id, mapping_type
        ORDER BY updated_at DESC, supplier_id)
)
SELECT * FROM first_hand
UNION ALL
SELECT t.global_entity_id, t.sku, dest_warehouse_id, 'store_to_store', r.supplier_id,
    if(r.supplier_id IS NULL, completed_at::DATE, r.updated_at)
FROM latest_transfers t
LEFT JOIN first_hand r ON r.global_entity_id = t.global_entity_id AND r.sku = t.sku
    AND r.warehouse_id = t.src_warehouse_id
WHERE NOT from_dc
QUALIFY 1 = row_number() OVER (
    PARTITION BY t.global_entity_id, t.sku, dest_warehouse_id
    ORDER BY r.mapping_type = 'direct_delivery')
