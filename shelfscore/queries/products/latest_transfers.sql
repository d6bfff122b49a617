WITH steps AS (
    SELECT *, unnest(status_history) AS step FROM store_transfers
), completions AS (
    SELECT global_entity_id, dest_warehouse_id, src_warehouse_id, step.modified_at AS completed_at,
        dc.warehouse_id IS NOT NULL AS from_dc, unnest(products) AS item
    FROM steps LEFT JOIN active_distribution_centres dc ON dc.warehouse_id = src_warehouse_id
    WHERE step.status = 'COMPLETED' AND dest_warehouse_id IS NOT NULL
        AND step.modified_at::DATE BETWEEN DATE '2024-04-01' AND DATE '2026-03-31'
)
SELECT global_entity_id, item.sku, dest_warehouse_id, from_dc, src_warehouse_id, completed_at
FROM completions WHERE item.sku IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY global_entity_id, item.sku, dest_warehouse_id, from_dc
    ORDER BY completed_at DESC, src_warehouse_id)
