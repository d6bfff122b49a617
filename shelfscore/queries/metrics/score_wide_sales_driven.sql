SELECT global_entity_id, time_granularity, time_period,
    division_type, supplier_level, brand_sup, entity_key,
    net_sales_eur, net_sales_lc, yoy_growth_eur, total_margin_lc, price_index,
    payment_days, doh, dpo, rebate, rebate_wo_allowance,
    sku_listed, sku_mature, efficient_movers, gpv_eur, weight_efficiency, listed_skus,
    spoilage_value_eur, retail_revenue_eur, spoilage_rate, delivery_cost_eur, delivery_cost_lc
FROM (SELECT * EXCLUDE (rebate) FROM rolling_quarter_financials)
NATURAL LEFT JOIN rebate_metrics
NATURAL LEFT JOIN efficiency_metrics
NATURAL LEFT JOIN listed_sku_metrics
NATURAL LEFT JOIN shrinkage_metrics
NATURAL LEFT JOIN delivery_cost_metrics
NATURAL LEFT JOIN price_index_metrics
NATURAL LEFT JOIN days_payable_metrics
