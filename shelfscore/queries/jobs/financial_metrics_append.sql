SELECT global_entity_id, time_granularity, division_type, supplier_level, count(*) AS row_count,
    count(DISTINCT time_period) AS period_count,
    sum(net_sales_eur)::DECIMAL(20, 2) AS net_sales_eur
FROM financial_metrics
WHERE regexp_matches(global_entity_id, '^KB_')
    OR (regexp_matches(global_entity_id, '^(ZP|MV)_') AND time_granularity <> 'YTD')
GROUP BY ALL
