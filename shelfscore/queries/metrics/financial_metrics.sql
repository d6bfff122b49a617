WITH keyed AS (
    SELECT *, [supplier_id, principal_supplier_id, brand_owner_name, brand_name, level_one,
            level_two, level_three, front_facing_level_one, front_facing_level_two] AS dimensions,
        dimensions[owner_no] AS brand_sup, dimensions[level_no] AS entity_key
    FROM financial_month_fact JOIN month_keys USING (month_start) WHERE in_scorecard
), totals AS (
    SELECT global_entity_id, time_granularity, time_period,
        division_type, supplier_level, brand_sup, entity_key,
        count(DISTINCT analytical_customer_id) AS total_customers,
        count(DISTINCT sku) AS total_skus,
        count(DISTINCT order_id) AS total_orders,
        count(DISTINCT warehouse_id) AS total_warehouses,
        coalesce(sum(quantity_sold), 0)::BIGINT AS quantity_sold,
        coalesce(sum(gbv_eur), 0)::DECIMAL(20, 2) AS gbv_eur,
        coalesce(sum(basket_eur), 0)::DECIMAL(20, 2) AS basket_eur,
        coalesce(sum(net_sales_eur), 0)::DECIMAL(20, 2) AS net_sales_eur,
        coalesce(sum(cogs_eur), 0)::DECIMAL(20, 2) AS cogs_eur,
        coalesce(sum(promo_sales_eur), 0)::DECIMAL(20, 2) AS promo_sales_eur,
        coalesce(sum(funding_eur), 0)::DECIMAL(20, 2) AS funding_eur,
        coalesce(sum(discount_eur), 0) AS discount_eur,
        (sum(net_sales_eur) - sum(cogs_eur))::DECIMAL(20, 2) AS front_margin_amt_eur,
        coalesce(sum(basket_lc), 0)::DECIMAL(20, 2) AS basket_lc,
        coalesce(sum(net_sales_lc), 0)::DECIMAL(20, 2) AS net_sales_lc,
        coalesce(sum(cogs_lc), 0)::DECIMAL(20, 2) AS cogs_lc,
        coalesce(sum(promo_sales_lc), 0)::DECIMAL(20, 2) AS promo_sales_lc,
        coalesce(sum(funding_lc), 0)::DECIMAL(20, 2) AS funding_lc,
        coalesce(sum(discount_lc), 0) AS discount_lc,
        (sum(net_sales_lc) - sum(cogs_lc))::DECIMAL(20, 2) AS front_margin_amt_lc
    FROM keyed GROUP BY ALL
)
SELECT global_entity_id, time_granularity, time_period,
    division_type, supplier_level, brand_sup, entity_key,
    total_customers, total_skus, total_orders, total_warehouses, quantity_sold, gbv_eur,
    basket_eur, net_sales_eur, cogs_eur, promo_sales_eur, funding_eur, discount_eur,
    front_margin_amt_eur,
    coalesce(promo_sales_eur::DOUBLE / nullif(net_sales_eur, 0), 0) AS promo_share_eur,
    (net_sales_eur + funding_eur - cogs_eur)::DOUBLE / nullif(net_sales_eur, 0) AS front_margin_eur,
    coalesce(ly.net_sales_ly_eur, 0) AS net_sales_ly_eur,
    (net_sales_eur - ly.net_sales_ly_eur)::DOUBLE / nullif(ly.net_sales_ly_eur, 0)
        AS yoy_growth_eur,
    basket_lc, net_sales_lc, cogs_lc, promo_sales_lc, funding_lc, discount_lc,
    front_margin_amt_lc,
    coalesce(promo_sales_lc::DOUBLE / nullif(net_sales_lc, 0), 0) AS promo_share_lc,
    (net_sales_lc + funding_lc - cogs_lc)::DOUBLE / nullif(net_sales_lc, 0) AS front_margin_lc,
    coalesce(ly.net_sales_ly_lc, 0) AS net_sales_ly_lc,
    (net_sales_lc - ly.net_sales_ly_lc)::DOUBLE / nullif(ly.net_sales_ly_lc, 0)
        AS yoy_growth_lc
FROM totals LEFT JOIN financial_prev_year ly USING (
    global_entity_id, time_granularity, time_period,
    division_type, supplier_level, brand_sup, entity_key)
