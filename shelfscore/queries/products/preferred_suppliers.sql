WITH agreed AS (
    SELECT global_entity_id, sku, unnest(suppliers) AS s FROM product_suppliers
), offers AS (
    SELECT *, unnest(s.warehouses) AS w FROM agreed
    WHERE s.is_supplier_deleted = false AND s.supplier_id IS NOT NULL
), feeds AS (
    SELECT global_entity_id, sku, unnest(replenishment) AS feed FROM product_suppliers
)
SELECT o.global_entity_id, o.sku, coalesce(feed.warehouse_id, w.warehouse_id) AS warehouse_id,
    s.supplier_id::VARCHAR AS supplier_id, coalesce(feed.dc_warehouse_id, '') AS dc_warehouse_id,
    w.is_preferred_supplier, s.supplier_updated_at::DATE AS updated_at
FROM offers o
LEFT JOIN feeds f ON f.global_entity_id = o.global_entity_id AND f.sku = o.sku
    AND feed.dc_warehouse_id = w.warehouse_id AND feed.warehouse_id IS NOT NULL
WHERE w.warehouse_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY o.global_entity_id, o.sku, coalesce(feed.warehouse_id, w.warehouse_id)
    ORDER BY w.is_preferred_supplier DESC, s.supplier_updated_at DESC, s.supplier_id,
        coalesce(feed.dc_warehouse_id, ''))
