WITH years AS (
    SELECT *, time_period[5:]::INT AS ytd_year FROM financial_metrics WHERE time_granularity = 'YTD'
), months AS (
    SELECT global_entity_id, time_period[:4]::INT AS ytd_year,
        division_type, supplier_level, brand_sup, entity_key, sum(net_sales_eur) AS all_months,
        sum(net_sales_eur) FILTER (time_period[6:7] <= '04') AS to_april
    FROM financial_metrics WHERE time_granularity = 'Monthly' GROUP BY ALL
)
SELECT global_entity_id, ytd_year, supplier_level, count(*) AS key_count,
    sum(net_sales_eur)::DECIMAL(20, 2) AS ytd_total,
    sum(all_months)::DECIMAL(20, 2) AS monthly_total,
    count(*) FILTER (abs(all_months - net_sales_eur) > 1) AS mismatches,
    max(abs(all_months - net_sales_eur))::DECIMAL(20, 2) AS max_delta,
    count(*) FILTER (to_april <> net_sales_eur) AS window_mismatches
FROM years NATURAL JOIN months GROUP BY ALL
