WITH skus AS (
    SELECT global_entity_id, sku, max(COLUMNS('supplier_id|brand|level'))
    FROM product_master GROUP BY ALL
), reported AS (
    SELECT *,
        list_sum([m.movement_qty FOR m IN stock_moves IF m.reason = 'Store Expired'])::BIGINT
            AS expired
    FROM sku_store_months WHERE is_dark_store AND stock_month <= DATE '2026-04-30'
)
SELECT global_entity_id, sku,
    date_trunc('month', stock_month)::DATE AS month_start,
    'Q' || quarter(stock_month) || '-' || year(stock_month) AS quarter_year,
    year(stock_month)::INT AS ytd_year,
    least(last_day(stock_month), DATE '2026-04-20') AS partition_month,
    coalesce(reported.supplier_id, skus.supplier_id) AS supplier_id,
    principal_supplier_id, brand_owner_name, brand_name, level_one, level_two, level_three,
    front_facing_level_one, front_facing_level_two,
    coalesce(sum(expired * wac_eur), 0)::DECIMAL(20, 2) AS spoilage_value_eur,
    coalesce(sum(retail_revenue_eur * is_sales_considered), 0)::DECIMAL(20, 2)
        AS retail_revenue_eur,
    coalesce(sum(expired * wac_lc), 0)::DECIMAL(20, 2) AS spoilage_value_lc,
    coalesce(sum(retail_revenue_lc * is_sales_considered), 0)::DECIMAL(20, 2)
        AS retail_revenue_lc
FROM reported JOIN skus USING (global_entity_id, sku)
GROUP BY ALL
