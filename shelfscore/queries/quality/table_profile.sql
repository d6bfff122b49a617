WITH profiles(table_name, row_count, market_count, supplier_count, first_date, last_date,
    month_count) AS (
    SELECT 'supplier_hierarchy', count(*), count(DISTINCT global_entity_id),
        count(DISTINCT supplier_id), NULL, NULL, NULL
    FROM supplier_hierarchy
    UNION ALL
    SELECT 'product_master', count(*), count(DISTINCT global_entity_id),
        count(DISTINCT supplier_id), NULL, NULL, NULL
    FROM product_master
    UNION ALL
    SELECT 'order_lines', count(*), count(DISTINCT global_entity_id),
        count(DISTINCT supplier_id), min(order_date), max(order_date),
        count(DISTINCT last_day(order_date))
    FROM order_lines
    UNION ALL
    SELECT 'financial_month_fact', count(*), count(DISTINCT global_entity_id),
        count(DISTINCT supplier_id), min(order_date), max(order_date),
        count(DISTINCT last_day(order_date))
    FROM financial_month_fact
    UNION ALL
    SELECT 'rebate_month_fact', count(*), count(DISTINCT global_entity_id),
        count(DISTINCT supplier_id), min(month_start), max(month_start),
        count(DISTINCT last_day(month_start))
    FROM rebate_month_fact
    UNION ALL
    SELECT 'financial_prev_year', count(*), count(DISTINCT global_entity_id),
        NULL, NULL, NULL, NULL
    FROM financial_prev_year
)
SELECT * EXCLUDE (month_count), (last_date - first_date)::INT AS days_span, month_count,
    row_count / nullif((SELECT count(*) FROM financial_month_fact), 0) AS row_ratio
FROM profiles
