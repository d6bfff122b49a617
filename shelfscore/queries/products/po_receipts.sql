WITH lines AS (
    SELECT *, unnest(if(len(products_purchased) > 0, products_purchased, [NULL])) AS line
    FROM purchase_orders
    WHERE fulfilled_localtime_at::DATE BETWEEN DATE '2024-04-01' AND DATE '2026-03-31'
)
SELECT global_entity_id, line.sku, supplier_id, supplier_name, warehouse_id, updated_at,
    line.created_localtime_at,
    sum(list_sum([r.received_qty FOR r IN line.receiving]))::BIGINT AS qty_received
FROM lines GROUP BY ALL
