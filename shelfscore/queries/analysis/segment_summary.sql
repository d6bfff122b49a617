WITH divisions AS (
    SELECT *, count(*) OVER (PARTITION BY time_period) AS month_size
    FROM supplier_segmentation
    WHERE is_eligible AND time_granularity = 'Monthly' AND division_type = 'division'
), figures AS (
    SELECT *, unnest(['net_profit_lc', 'abv_lc', 'frequency', 'penetration', 'importance_score',
            'productivity_score']) AS kpi,
        unnest([net_profit_lc::DOUBLE, abv_lc, frequency, penetration, importance_score,
            productivity_score]) AS figure
    FROM divisions
)
SELECT time_period, segment, kpi, count(*) AS supplier_count,
    100 * count(*) / max(month_size) AS share_pct,
    avg(figure) AS mean_value, stddev_samp(figure) AS std_value,
    quantile_cont(figure, 0.25) AS q1_value, quantile_cont(figure, 0.5) AS median_value,
    quantile_cont(figure, 0.75) AS q3_value
FROM figures GROUP BY ALL
