SELECT global_entity_id, time_granularity, segment, count(*) AS supplier_count,
    count(*) FILTER (is_eligible) AS eligible_count,
    avg(importance_score) AS avg_importance, avg(productivity_score) AS avg_productivity
FROM supplier_segmentation GROUP BY ALL
