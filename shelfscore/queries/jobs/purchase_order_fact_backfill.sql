SELECT global_entity_id, month_start,
    CASE WHEN regexp_matches(global_entity_id, 'KB_|XD')
            AND create_date BETWEEN DATE '2025-02-01' AND DATE '2025-10-31' THEN 'backfill'
        WHEN create_date >= DATE '2025-09-01' THEN 'initial' END AS load_tag,
    count(*) AS row_count, count(DISTINCT po_order_id) AS po_orders,
    sum(demanded_qty)::BIGINT AS demanded_qty
FROM purchase_order_month_fact WHERE load_tag IS NOT NULL GROUP BY ALL
