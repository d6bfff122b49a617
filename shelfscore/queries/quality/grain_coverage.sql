WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY global_entity_id, time_granularity, time_period,
        division_type, supplier_level, brand_sup, entity_key) AS copy_no
    FROM score_wide
)
SELECT global_entity_id, time_granularity, division_type, supplier_level, count(*) AS row_count,
    count(DISTINCT time_period) AS period_count, count(DISTINCT entity_key) AS entity_count,
    min(time_period) AS first_period, max(time_period) AS last_period,
    coalesce(sum(net_sales_eur), 0)::DECIMAL(20, 2) AS net_sales_eur,
    count(*) FILTER (net_sales_eur IS NULL) AS rows_without_sales,
    count(*) FILTER (copy_no = 2) AS repeated_keys
FROM numbered GROUP BY ALL
