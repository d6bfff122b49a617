WITH totals AS (
    SELECT global_entity_id, supplier_id, date_trunc('month', order_date)::DATE AS month_start,
        count(DISTINCT order_id) AS order_count, count(*) AS line_count,
        coalesce(sum(net_sales_eur), 0)::DECIMAL(20, 2) AS net_sales_eur,
        coalesce(sum(cogs_eur), 0)::DECIMAL(20, 2) AS cogs_eur,
        coalesce(sum(funding_eur), 0)::DECIMAL(20, 2) AS funding_eur,
        coalesce(sum(promo_sales_eur), 0)::DECIMAL(20, 2) AS promo_sales_eur
    FROM order_lines GROUP BY ALL
)
SELECT *,
    (net_sales_eur + funding_eur - cogs_eur)::DOUBLE / nullif(net_sales_eur, 0) AS front_margin_eur
FROM totals
