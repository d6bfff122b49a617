-- For each month, the periods and the 27 owner and level pairs that it counts towards, flagged by
-- the tables that use them. `owner_no` and `level_no` are positions among the nine dimensions.
WITH months AS (
    SELECT unnest(generate_series(DATE '2023-07-01', DATE '2026-04-01', INTERVAL 1 MONTH))::DATE
        AS month_start
), periods AS (
    SELECT month_start, unnest(['Monthly', 'Quarterly', 'YTD']) AS time_granularity,
        unnest([month_start::VARCHAR, 'Q' || quarter(month_start) || '-' || year(month_start),
            'YTD-' || year(month_start)]) AS time_period
    FROM months
), owners AS (
    SELECT *, unnest(['division', 'principal', 'brand_owner', 'brand_name']) AS division_type,
        unnest([1, 2, 3, 4]) AS owner_no
    FROM periods
), pairs AS (
    SELECT *, unnest(['supplier', 'brand_name', 'level_one', 'level_two', 'level_three',
            'front_facing_level_one', 'front_facing_level_two']) AS supplier_level,
        unnest([owner_no, 4, 5, 6, 7, 8, 9]) AS level_no
    FROM owners
)
SELECT *,
    month_start >= DATE '2025-01-01' AS in_whole_years,
    in_whole_years AND (time_granularity <> 'YTD' OR month(month_start) <= 4) AS in_scorecard,
    time_granularity <> 'YTD' AND level_no <= 7 AS in_master_levels,
    in_master_levels AND month_start >= DATE '2025-04-01' AS in_rolling,
    in_master_levels AND owner_no <> 4 AND level_no <> 4 AS in_classic
FROM pairs
WHERE (division_type, supplier_level) <> ('brand_name', 'supplier')
