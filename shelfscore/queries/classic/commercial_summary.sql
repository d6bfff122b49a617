WITH lines AS (
    SELECT l.*, date_trunc('month', l.order_date)::DATE AS month_start,
        o.order_value_lc.total_amt_paid_net_lc AS basket
    FROM order_lines l JOIN completed_orders o USING (order_id)
), keyed AS (
    SELECT *, [supplier_id, principal_supplier_id, brand_owner_name, brand_name, level_one,
            level_two, level_three, front_facing_level_one, front_facing_level_two] AS dimensions,
        dimensions[owner_no] AS brand_sup, dimensions[level_no] AS entity_key
    FROM lines JOIN month_keys USING (month_start) WHERE in_classic
), keyed_rebates AS (
    SELECT *, [supplier_id, principal_supplier_id, brand_owner_name, brand_name, level_one,
            level_two, level_three, front_facing_level_one, front_facing_level_two] AS dimensions,
        dimensions[owner_no] AS brand_sup, dimensions[level_no] AS entity_key
    FROM rebate_month_fact JOIN month_keys USING (month_start) WHERE in_classic
), sales AS (
    SELECT global_entity_id, time_granularity, time_period,
        division_type, supplier_level, brand_sup, entity_key,
        count(DISTINCT order_id) AS order_count,
        count(DISTINCT analytical_customer_id) AS customer_count,
        count(DISTINCT sku) AS skus_sold,
        count(DISTINCT warehouse_id) AS warehouses_sold,
        coalesce(sum(net_sales_eur), 0)::DECIMAL(20, 2) AS net_sales_eur,
        coalesce(sum(net_sales_lc), 0)::DECIMAL(20, 2) AS net_sales_lc,
        coalesce(sum(cogs_lc), 0)::DECIMAL(20, 2) AS cogs_lc,
        coalesce(sum(promo_sales_lc), 0)::DECIMAL(20, 2) AS promo_sales_lc,
        coalesce(sum(funding_lc), 0)::DECIMAL(20, 2) AS funding_lc,
        list(DISTINCT {'id': order_id, 'basket': basket}) AS baskets
    FROM keyed GROUP BY ALL
), markets AS (
    SELECT global_entity_id, time_period, count(DISTINCT order_id) AS market_orders,
        count(DISTINCT analytical_customer_id) AS market_customers
    FROM keyed GROUP BY ALL
), rebates AS (
    SELECT global_entity_id, time_granularity, time_period,
        division_type, supplier_level, brand_sup, entity_key,
        list(DISTINCT {'sku': sku, 'supplier': supplier_id, 'month': month_start, 'rebate': rebate,
            'purchases': calc_net_delivered - calc_net_return}) AS bookings
    FROM keyed_rebates GROUP BY ALL
)
SELECT global_entity_id, time_granularity, time_period,
    division_type, supplier_level, brand_sup, entity_key,
    lower(concat_ws('-', global_entity_id, time_granularity, time_period,
        division_type, supplier_level, brand_sup, entity_key)) AS unique_code,
    order_count, customer_count, skus_sold, warehouses_sold,
    markets.market_orders, markets.market_customers,
    net_sales_eur, net_sales_lc, cogs_lc, promo_sales_lc, funding_lc,
    coalesce(list_sum([b.basket FOR b IN baskets]), 0)::DECIMAL(20, 2) AS basket_lc,
    list_sum([b.rebate FOR b IN bookings])::DECIMAL(20, 2) AS rebate_lc,
    list_sum([b.purchases FOR b IN bookings])::DECIMAL(20, 2) AS net_purchases_lc
FROM sales NATURAL JOIN markets NATURAL LEFT JOIN rebates
