WITH creators AS (
    SELECT *, global_entity_id IN ('KB_XA', 'KB_XB') AS is_strict,
        NOT is_strict OR created_by = 'Demand Planner' AS counts
    FROM operations_by_creator
), totals AS (
    SELECT global_entity_id, time_granularity, time_period,
        division_type, supplier_level, brand_sup, entity_key,
        coalesce(sum(received_qty) FILTER (counts), 0)::BIGINT AS fill_num,
        coalesce(sum(demanded_qty + unfulfilled_qty) FILTER (counts), 0)::BIGINT AS fill_den,
        coalesce(sum(on_time_orders) FILTER (counts), 0)::BIGINT AS otd_num,
        coalesce(sum(non_cancelled_orders + cancelled_orders) FILTER (counts), 0)::BIGINT
            AS otd_den,
        count(*) FILTER (is_strict AND created_by = 'Store Ops') > 0 AS by_store,
        count(*) FILTER (is_strict AND created_by = 'Demand Planner') > 0 AS by_planner
    FROM creators GROUP BY ALL
)
SELECT * EXCLUDE (by_store, by_planner),
    fill_num / nullif(fill_den, 0) AS fill_rate, otd_num / nullif(otd_den, 0) AS otd,
    if(by_store, if(by_planner, 'Partial', 'Yes'), if(by_planner, 'No', NULL)) AS vendor_managed
FROM totals
