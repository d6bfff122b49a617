WITH schemes(a, f, p) AS (
    VALUES (30, 30, 40), (40, 30, 30), (50, 30, 20), (0, 100, 0), (100, 0, 0)
), scored AS (
    SELECT *, concat_ws('-', a, f, p) AS scheme,
        a * abv_score / 30 + f * frequency_score / 30 + p * penetration_score / 40 AS score
    FROM schemes LEFT JOIN sizeable_principals ON true
), correlations AS (
    SELECT scheme,
        nullif(corr(score, net_profit_lc), 'NaN') AS r_profit,
        nullif(corr(score, net_sales_lc), 'NaN') AS r_sales,
        nullif(corr(score, margin), 'NaN') AS r_margin,
        nullif(corr(score, penetration), 'NaN') AS r_penetration,
        nullif(corr(score, frequency), 'NaN') AS r_frequency,
        nullif(corr(score, abv_lc), 'NaN') AS r_abv
    FROM scored GROUP BY ALL
), means AS (
    SELECT *, list_avg([r_profit, r_sales, r_margin, r_penetration, r_frequency, r_abv]) AS mean_r
    FROM correlations
)
SELECT *, if(mean_r IS NULL, NULL, 1 + (
    SELECT count(*) FROM means other WHERE round(other.mean_r, 9) > round(means.mean_r, 9)))::INT
    AS place
FROM means
