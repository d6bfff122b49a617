WITH kinds AS (
    SELECT global_entity_id, if(supplier_id = '_unknown_', 'none', mapping_type) AS evidence,
        count(*) AS line_count, coalesce(sum(net_sales_eur), 0)::DECIMAL(20, 2) AS net_sales_eur
    FROM order_lines GROUP BY ALL
), markets AS (
    SELECT global_entity_id, sum(net_sales_eur) AS market_sales FROM order_lines GROUP BY ALL
)
SELECT kinds.*, net_sales_eur::DOUBLE / nullif(market_sales, 0) AS sales_share
FROM kinds JOIN markets USING (global_entity_id)
