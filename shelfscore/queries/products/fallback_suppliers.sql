WITH batches AS (
    SELECT global_entity_id, sku, coalesce(b.supplier_id, r.supplier_id) AS supplier_id,
        count(DISTINCT warehouse_id) AS warehouse_count, sum(qty_received)::BIGINT AS qty_received,
        updated_at AS batch_time
    FROM named_receipts r LEFT JOIN best_suppliers b USING (global_entity_id, sku)
    WHERE warehouse_id NOT IN (SELECT warehouse_id FROM active_distribution_centres)
        AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouses WHERE is_central_site)
    GROUP BY ALL
)
SELECT * EXCLUDE (batch_time), batch_time::DATE AS updated_at FROM batches
QUALIFY 1 = row_number() OVER (
    PARTITION BY global_entity_id, sku, supplier_id
    ORDER BY warehouse_count DESC, qty_received DESC, batch_time DESC)
