SELECT global_entity_id, time_period, division_type, count(*) AS row_count,
    count(*) FILTER (m.supplier_name <> entity_key) AS matched_count,
    count(*) FILTER (m.supplier_name = entity_key) AS fallback_count,
    count(*) FILTER (m.supplier_name IS NULL) AS null_names,
    100 * count(*) FILTER (m.supplier_name <> entity_key) / count(*) AS match_rate_pct,
    count(DISTINCT m.supplier_name) AS distinct_names, count(DISTINCT entity_key) AS distinct_keys,
    count(DISTINCT m.supplier_name) > 0.8 * count(DISTINCT entity_key) AS is_diverse,
    count(*) FILTER (s.supplier_name IS DISTINCT FROM m.supplier_name) AS segment_mismatches
FROM supplier_master m
LEFT JOIN supplier_segmentation s USING (
    global_entity_id, time_granularity, time_period,
    division_type, supplier_level, brand_sup, entity_key)
GROUP BY ALL
