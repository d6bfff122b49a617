SELECT global_entity_id, time_granularity, time_period,
    division_type, supplier_level, brand_sup, entity_key,
    otd AS ratio_otd, fill_rate AS ratio_fill_rate, price_index AS ratio_price_index,
    spoilage_rate AS ratio_spoilage,
    weight_efficiency / nullif(gpv_eur, 0) AS ratio_efficiency,
    yoy_growth_lc AS ratio_yoy,
    rebate::DOUBLE / nullif(net_sales_lc, 0) AS ratio_back_margin,
    (front_margin_amt_lc + funding_lc)::DOUBLE / nullif(net_sales_lc, 0) AS ratio_front_margin,
    discount_lc / nullif(net_sales_lc + discount_lc, 0) AS ratio_gbd,
    promo_sales_lc::DOUBLE / nullif(net_sales_lc, 0) AS ratio_promo,
    basket_lc::DOUBLE / nullif(total_orders, 0) AS ratio_abv,
    total_orders / nullif(total_customers, 0) AS ratio_frequency,
    100 * total_customers / nullif(w.market_customers, 0) AS ratio_penetration,
    stock_value_eur / nullif(cogs_monthly_eur / days_in_month, 0) AS ratio_doh,
    delivery_cost_lc / nullif(net_sales_lc, 0) AS ratio_delivery_cost,
    (net_sales_lc + funding_lc - cogs_lc + rebate)::DOUBLE / nullif(net_sales_lc, 0)
        AS ratio_net_profit
FROM score_wide w
WHERE supplier_level = 'supplier' AND time_granularity IN ('Monthly', 'YTD')
    AND division_type IN ('division', 'principal')
