WITH owner_keys AS (
    SELECT * FROM month_keys WHERE in_classic AND supplier_level = 'supplier'
), per_order AS (
    SELECT l.global_entity_id, time_period, division_type, order_id,
        [supplier_id, principal_supplier_id, brand_owner_name][owner_no] AS brand_sup,
        any_value(o.order_value_euro.total_amt_paid_net_eur) AS basket,
        sum(quantity_sold) AS quantity, sum(cogs_eur) AS cogs, sum(funding_eur) AS funding,
        sum(promo_sales_eur) AS promo, sum(discount_eur) AS off_eur, sum(discount_lc) AS off_lc
    FROM order_lines l JOIN completed_orders o USING (order_id)
    JOIN owner_keys ON month_start = date_trunc('month', l.order_date)
    GROUP BY ALL
), sales AS (
    SELECT global_entity_id, time_period, division_type, brand_sup,
        coalesce(sum(quantity), 0)::BIGINT AS quantity_sold,
        coalesce(sum(cogs), 0)::DECIMAL(20, 2) AS cogs_eur,
        coalesce(sum(funding), 0)::DECIMAL(20, 2) AS funding_eur,
        coalesce(sum(promo), 0)::DECIMAL(20, 2) AS promo_sales_eur,
        coalesce(sum(off_eur), 0) AS discount_eur, coalesce(sum(off_lc), 0) AS discount_lc,
        coalesce(sum(basket), 0)::DECIMAL(20, 2) AS basket_eur
    FROM per_order GROUP BY ALL
), bookings AS (
    SELECT DISTINCT global_entity_id, time_period, division_type,
        [supplier_id, principal_supplier_id, brand_owner_name][owner_no] AS brand_sup,
        sku, supplier_id, month_start, rebate_wo_allowance
    FROM rebate_month_fact JOIN owner_keys USING (month_start)
), rebates AS (
    SELECT global_entity_id, time_period, division_type, brand_sup,
        sum(rebate_wo_allowance) AS proper
    FROM bookings GROUP BY ALL
), owners AS (
    SELECT *, coalesce(proper, 0)::DECIMAL(20, 2) AS rebate_wo_allowance_lc,
        basket_eur::DOUBLE / order_count AS abv_eur
    FROM commercial_summary NATURAL JOIN sales NATURAL LEFT JOIN rebates
    WHERE supplier_level = 'supplier'
), ranges AS (
    SELECT global_entity_id, time_period, division_type,
        quantile_cont(abv_eur, [0.15, 0.95]) AS abv_range
    FROM owners WHERE net_sales_eur >= 1000 GROUP BY ALL
), scored AS (
    -- The tolerance allows for DuckDB interpolating inexactly between two equal values.
    SELECT *, CASE WHEN abv_range IS NULL THEN 0
        WHEN abv_eur >= abv_range[2] - abs(abv_range[2]) * 1e-15 THEN 50
        WHEN abv_eur <= abv_range[1] THEN 0
        ELSE 50 * (abv_eur - abv_range[1]) / (abv_range[2] - abv_range[1]) END AS abv_points
    FROM owners NATURAL JOIN basket_led_segmentation NATURAL LEFT JOIN ranges
)
SELECT global_entity_id, time_granularity, time_period,
    division_type, supplier_level, brand_sup, entity_key,
    quantity_sold, cogs_eur, funding_eur, promo_sales_eur, discount_eur, discount_lc, basket_eur,
    rebate_wo_allowance_lc,
    quantity_sold / coalesce(nullif(skus_sold * warehouses_sold, 0), 1) AS velocity,
    100 * order_count / market_orders AS basket_penetration,
    abv_eur,
    net_sales_eur / order_count AS sales_per_order_eur,
    net_sales_lc / order_count AS sales_per_order_lc,
    coalesce((net_sales_eur + funding_eur - cogs_eur) / nullif(net_sales_eur, 0), 0)
        AS front_margin_eur,
    coalesce((net_sales_lc + funding_lc - cogs_lc) / nullif(net_sales_lc, 0), 0) AS front_margin_lc,
    (net_sales_lc + funding_lc - cogs_lc + rebate_wo_allowance_lc)::DECIMAL(20, 2)
        AS net_profit_wo_allowance_lc,
    coalesce(rebate_lc / nullif(net_sales_lc, 0), 0) AS back_margin_lc,
    coalesce(rebate_wo_allowance_lc / nullif(net_sales_lc, 0), 0) AS back_margin_wo_allowance_lc,
    coalesce(net_profit_wo_allowance_lc / nullif(net_sales_lc, 0), 0)
        AS total_margin_wo_allowance_lc,
    round(abv_points, 9) AS abv_score_eur,
    round(abv_points + frequency_score + penetration_score, 9) AS productivity_score_eur
FROM scored
