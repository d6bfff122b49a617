WITH starts AS (
    SELECT time_period, min(month_start) AS first_month FROM month_keys GROUP BY ALL
), numbered AS (
    SELECT *, [global_entity_id, time_granularity, division_type, supplier_level, brand_sup,
            entity_key] AS series,
        row_number() OVER (PARTITION BY series ORDER BY first_month) AS place
    FROM commercial_summary JOIN starts USING (time_period)
)
SELECT r.global_entity_id, r.time_granularity, r.time_period,
    r.division_type, r.supplier_level, r.brand_sup, r.entity_key, b.time_period AS base_period,
    r.net_sales_eur, b.net_sales_eur AS base_sales_eur,
    (r.net_sales_eur - b.net_sales_eur)::DOUBLE / nullif(b.net_sales_eur, 0) AS growth_eur,
    r.net_sales_lc, b.net_sales_lc AS base_sales_lc,
    (r.net_sales_lc - b.net_sales_lc)::DOUBLE / nullif(b.net_sales_lc, 0) AS growth_lc
FROM numbered r
LEFT JOIN numbered b ON b.series = r.series
    AND b.place = r.place - if(r.time_granularity = 'Monthly', 12, 4)
