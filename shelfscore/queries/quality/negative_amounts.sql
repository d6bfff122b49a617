WITH amounts AS (
    SELECT 'rebate' AS check_name, global_entity_id, coalesce(sum(rebate), 0) AS amount
    FROM rebate_lines
    WHERE rebate_month <= DATE '2026-04-30' AND trading_term_type <> 'Frontmargin'
    GROUP BY global_entity_id, sku, supplier_id, last_day(rebate_month)
    UNION ALL
    SELECT 'order_value', global_entity_id, order_value_euro.total_amt_paid_net_eur
    FROM completed_orders
)
SELECT check_name, global_entity_id, count(*) AS checked,
    count(*) FILTER (amount < 0) AS negative_count,
    min(amount) FILTER (amount < 0)::DECIMAL(20, 2) AS lowest,
    max(amount) FILTER (amount < 0)::DECIMAL(20, 2) AS highest,
    min(amount) >= 0 AS passed
FROM amounts WHERE amount IS NOT NULL GROUP BY ALL
