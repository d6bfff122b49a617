WITH compared AS (
    SELECT time_period, segment AS own_segment,
        unnest(['Key Accounts', 'Standard', 'Niche', 'Long Tail']) AS segment,
        unnest([18.5, 23, 7, 51]) AS target
    FROM sizeable_principals
), counted AS (
    SELECT time_period, segment, target, count(*) AS total,
        count(*) FILTER (own_segment = segment) AS supplier_count
    FROM compared GROUP BY ALL
)
SELECT time_period, segment, supplier_count, 100 * supplier_count / total AS share_pct,
    target::DOUBLE AS target_pct, share_pct - target_pct AS drift_points,
    round(abs(drift_points), 9) > 5 AS needs_review
FROM counted
