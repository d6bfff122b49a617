WITH suppliers AS (
    SELECT *, if(time_granularity = 'Monthly', time_period, (
        SELECT max(time_period) FROM scoring_params p
        WHERE p.global_entity_id = f.global_entity_id)) AS judged_by
    FROM financial_metrics f
    NATURAL LEFT JOIN purchase_order_metrics
    NATURAL LEFT JOIN efficiency_metrics
    NATURAL LEFT JOIN rebate_metrics
    WHERE supplier_level = 'supplier' AND time_granularity IN ('Monthly', 'YTD')
        AND division_type IN ('division', 'principal') AND net_sales_eur > 1000
)
SELECT global_entity_id, time_granularity, time_period,
    division_type, supplier_level, brand_sup, entity_key, net_sales_eur,
    fill_rate AS ratio_fill_rate, otd AS ratio_otd, yoy_growth_eur AS ratio_yoy,
    weight_efficiency / nullif(gpv_eur, 0) AS ratio_efficiency,
    discount_lc / nullif(net_sales_lc + discount_lc, 0) AS ratio_gbd,
    rebate::DOUBLE / nullif(net_sales_lc, 0) AS ratio_back_margin,
    (front_margin_amt_lc + funding_lc)::DOUBLE / nullif(net_sales_lc, 0) AS ratio_front_margin,
    yoy_max, bm_start, bm_end, fm_start, fm_end, gbd_target, gbd_lower, gbd_upper
FROM suppliers
NATURAL LEFT JOIN (SELECT * RENAME (time_period AS judged_by) FROM scoring_params)
NATURAL LEFT JOIN (SELECT * RENAME (time_period AS judged_by) FROM market_yoy)
