WITH features AS (
    SELECT global_entity_id, time_period, entity_key, margin,
        margin / nullif(median(margin) OVER peers, 0) AS margin_ratio,
        percent_rank() OVER (peers ORDER BY net_profit_lc) AS profit_percentile,
        penetration,
        abv_lc / nullif(median(abv_lc) OVER peers, 0) AS abv_ratio,
        frequency / nullif(median(frequency) OVER peers, 0) AS frequency_ratio
    FROM sizeable_principals
    WINDOW peers AS (PARTITION BY global_entity_id, time_period)
)
SELECT *, (margin_ratio > 100) IS TRUE AS is_outlier FROM features
