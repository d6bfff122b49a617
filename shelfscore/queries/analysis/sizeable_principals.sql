-- The eligible monthly segment rows of principals, with their sales and profit margin.
SELECT s.*, net_sales_lc, net_profit_lc::DOUBLE / nullif(net_sales_lc, 0) AS margin
FROM supplier_segmentation s NATURAL JOIN financial_metrics
WHERE is_eligible AND time_granularity = 'Monthly' AND division_type = 'principal'
