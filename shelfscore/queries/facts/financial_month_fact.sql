WITH lines AS (
    SELECT l.*, o.order_value_euro AS eur, o.order_value_lc AS lc,
        1 = row_number() OVER (
            PARTITION BY order_id, supplier_id ORDER BY sku NULLS FIRST, line_no) AS is_first
    FROM order_lines l JOIN completed_orders o USING (order_id)
)
SELECT order_id, line_no, global_entity_id, order_date,
    date_trunc('month', order_date)::DATE AS month_start,
    'Q' || quarter(order_date) || '-' || year(order_date) AS quarter_year,
    year(order_date)::INT AS ytd_year,
    least(last_day(order_date), DATE '2026-04-20') AS partition_month,
    warehouse_id, analytical_customer_id, sku, supplier_id, principal_supplier_id,
    brand_owner_name, brand_name, level_one, level_two, level_three,
    front_facing_level_one, front_facing_level_two, quantity_sold,
    net_sales_eur, cogs_eur, funding_eur, promo_sales_eur, discount_eur,
    if(is_first, eur.total_amt_paid_net_eur, 0)::DECIMAL(20, 2) AS basket_eur,
    net_sales_lc, cogs_lc, funding_lc, promo_sales_lc, discount_lc,
    if(is_first, lc.total_amt_paid_net_lc, 0)::DECIMAL(20, 2) AS basket_lc,
    if(is_first, eur.amt_gbv_eur, 0)::DECIMAL(20, 2) AS gbv_eur
FROM lines
