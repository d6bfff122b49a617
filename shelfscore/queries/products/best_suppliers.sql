-- Per market and SKU, the most recently agreed supplier that is in the hierarchy.
SELECT global_entity_id, sku, p.supplier_id
FROM preferred_suppliers p
SEMI JOIN supplier_hierarchy USING (global_entity_id, supplier_id)
LEFT JOIN catalog_listings l USING (global_entity_id, sku, warehouse_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY global_entity_id, sku
    ORDER BY coalesce(p.updated_at, l.updated_at, DATE '1999-01-01') DESC,
        p.supplier_id::BIGINT DESC)
