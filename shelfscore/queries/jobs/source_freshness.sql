WITH covered(table_name, global_entity_id, month_start) AS (
    SELECT 'rebate_month_fact', global_entity_id, month_start FROM rebate_month_fact
    UNION SELECT 'efficiency_month_fact', global_entity_id, month_start FROM efficiency_month_fact
    UNION SELECT 'listed_sku_month_fact', global_entity_id, month_start FROM listed_sku_month_fact
    UNION SELECT 'shrinkage_month_fact', global_entity_id, month_start FROM shrinkage_month_fact
    UNION SELECT 'price_index_month_fact', global_entity_id, month_start FROM price_index_month_fact
    UNION SELECT 'purchase_order_month_fact', global_entity_id, month_start
        FROM purchase_order_month_fact
    UNION SELECT 'days_payable_month_fact', global_entity_id, month_start
        FROM days_payable_month_fact
    UNION SELECT 'delivery_cost_month_fact', global_entity_id, month_start
        FROM delivery_cost_month_fact WHERE delivery_cost_eur IS NOT NULL
), sold AS (
    SELECT global_entity_id, month_start, sum(net_sales_eur) AS sales
    FROM financial_month_fact WHERE month_start >= DATE '2025-01-01' GROUP BY ALL
), due AS (
    SELECT *, unnest(['rebate', 'efficiency', 'listed_sku', 'shrinkage', 'price_index',
        'purchase_order', 'days_payable', 'delivery_cost']) || '_month_fact' AS table_name
    FROM sold
), months AS (
    SELECT due.*, covered.month_start IS NULL AS is_missing,
        is_missing AND year(due.month_start) = 2026 AS is_gap,
        bool_or(is_gap) OVER (PARTITION BY global_entity_id, table_name ORDER BY due.month_start)
            AS has_had_gap
    FROM due LEFT JOIN covered USING (table_name, global_entity_id, month_start)
), latest AS (
    SELECT table_name, global_entity_id, max(month_start) AS fact_month FROM covered GROUP BY ALL
)
SELECT global_entity_id, table_name, max(month_start) AS sales_month, fact_month,
    date_diff('month', fact_month, greatest(fact_month, max(month_start)))::INT AS months_behind,
    coalesce(list(month_start ORDER BY month_start) FILTER (is_missing), []) AS missing_months,
    NOT bool_or(is_gap) AS ytd_complete,
    coalesce(sum(sales) FILTER (is_gap), 0)::DECIMAL(20, 2) AS uncovered_sales_eur,
    max(month_start) FILTER (year(month_start) = 2026 AND NOT has_had_gap) AS comparable_through
FROM months LEFT JOIN latest USING (table_name, global_entity_id)
GROUP BY global_entity_id, table_name, fact_month
