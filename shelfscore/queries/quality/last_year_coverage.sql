SELECT global_entity_id, time_period, count(*) AS row_count,
    count(*) FILTER (net_sales_ly_eur > 0) AS rows_with_ly,
    100 * count(*) FILTER (net_sales_ly_eur > 0) / count(*) AS pct_with_ly,
    avg(net_sales_ly_eur)::DOUBLE AS avg_ly_eur
FROM financial_metrics WHERE time_granularity = 'YTD' AND supplier_level = 'supplier'
GROUP BY ALL
