-- Every supplier is placed under every pair of cut-offs. Gaps are in points times the suppliers.
WITH cutoffs AS (
    SELECT i::INT AS i, p::INT AS p FROM range(101) AS importance(i), range(101) AS productivity(p)
), placed AS (
    SELECT time_period, i, p, segment,
        CASE WHEN importance_score > i AND productivity_score >= p THEN 'Key Accounts'
            WHEN importance_score > i THEN 'Standard'
            WHEN productivity_score >= p THEN 'Niche' ELSE 'Long Tail' END AS proposed
    FROM sizeable_principals, cutoffs
), sizes AS (
    SELECT time_period, i, p, count(*) AS total,
        count(*) FILTER (proposed = 'Key Accounts') AS key_accounts,
        count(*) FILTER (proposed = 'Standard') AS standard,
        count(*) FILTER (proposed = 'Niche') AS niche,
        count(*) FILTER (proposed = 'Long Tail') AS long_tail,
        count(*) FILTER (proposed <> segment) AS moved_count
    FROM placed GROUP BY ALL
), rated AS (
    SELECT *, [abs(100 * key_accounts - 18.5 * total), abs(100 * standard - 23.0 * total),
            abs(100 * niche - 7.0 * total), abs(100 * long_tail - 51.0 * total)] AS gaps,
        list_max(gaps) AS largest
    FROM sizes
), today AS (
    SELECT time_period, largest AS largest_today FROM rated WHERE i = 15 AND p = 40
)
SELECT time_period, total AS supplier_count,
    largest_today::DOUBLE / total AS current_gap, largest_today > 5 * total AS needs_review,
    i AS importance_cutoff, p AS productivity_cutoff,
    largest::DOUBLE / total AS best_gap, largest <= 5 * total AS within_tolerance,
    100 * key_accounts / total AS key_accounts_pct, 100 * standard / total AS standard_pct,
    100 * niche / total AS niche_pct, 100 * long_tail / total AS long_tail_pct, moved_count
FROM rated JOIN today USING (time_period)
QUALIFY row_number() OVER (
    PARTITION BY time_period ORDER BY largest, list_sum(gaps), abs(i - 15) + abs(p - 40), i, p) = 1
