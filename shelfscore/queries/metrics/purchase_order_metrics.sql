WITH flagged AS (
    SELECT *, cancel_reason IN ('Supplier non fulfillment', 'AUTO CANCELLED',
        'PO rejected on site (Quality issue)', 'Stock not available') AS is_faulted
    FROM purchase_order_month_fact
), keyed AS (
    SELECT *, [supplier_id, principal_supplier_id, brand_owner_name, brand_name, level_one,
            level_two, level_three, front_facing_level_one, front_facing_level_two] AS dimensions,
        dimensions[owner_no] AS brand_sup, dimensions[level_no] AS entity_key
    FROM flagged JOIN month_keys USING (month_start) WHERE in_scorecard
), totals AS (
    SELECT global_entity_id, time_granularity, time_period,
        division_type, supplier_level, brand_sup, entity_key,
        count(DISTINCT po_order_id) AS po_orders,
        count(DISTINCT po_order_id) FILTER (is_compliant) AS compliant_orders,
        count(DISTINCT po_order_id) FILTER (
            is_compliant AND order_received_on_time = 1
        ) AS on_time_orders,
        count(DISTINCT po_order_id) FILTER (
            is_compliant AND cancel_reason IS NULL
        ) AS non_cancelled_orders,
        count(DISTINCT po_order_id) FILTER (is_faulted) AS cancelled_orders,
        coalesce(sum(received_qty) FILTER (is_compliant AND order_status = 'done'), 0)::BIGINT
            AS received_qty,
        coalesce(sum(demanded_qty) FILTER (is_compliant AND order_status = 'done'), 0)::BIGINT
            AS demanded_qty,
        coalesce(sum(demanded_qty) FILTER (is_faulted), 0)::BIGINT AS unfulfilled_qty,
        coalesce(sum(received_qty), 0)::BIGINT AS received_qty_all,
        coalesce(sum(demanded_qty), 0)::BIGINT AS demanded_qty_all
    FROM keyed GROUP BY ALL
)
SELECT *,
    received_qty::DOUBLE / nullif(demanded_qty, 0) AS fill_rate,
    on_time_orders::DOUBLE / nullif(non_cancelled_orders, 0) AS otd
FROM totals
