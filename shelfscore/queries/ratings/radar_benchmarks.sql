WITH scoped AS (
    SELECT *, unnest(['Global', 'Entity', 'Segment', 'Supplier']) AS benchmark_scope,
        unnest([0, 1, 2, 3]) AS depth,
        unnest(['Global', global_entity_id, segment, supplier_name]) AS benchmark_label
    FROM supplier_master
), axes AS (
    SELECT *, unnest(['Growth YoY', 'Efficiency', 'Gross Basket Discount', 'Back Margin',
            'Front Margin']) AS metric_name,
        unnest([wscore_num_yoy / 10, wscore_num_efficiency / 30, wscore_num_gbd / 20,
            wscore_num_back_margin / 25, wscore_num_front_margin / 15]) AS weighted_share
    FROM scoped
)
SELECT benchmark_scope, time_granularity, time_period, division_type,
    if(depth >= 1, global_entity_id, NULL) AS global_entity_id,
    if(depth >= 2, segment, NULL) AS segment,
    if(depth = 3, entity_key, NULL) AS entity_key,
    metric_name, benchmark_label,
    100 * sum(weighted_share) / nullif(sum(wscore_denom), 0) AS metric_value
FROM axes GROUP BY ALL HAVING metric_value IS NOT NULL
