SELECT global_entity_id, time_period,
    row_number() OVER (PARTITION BY global_entity_id, time_period ORDER BY
        round(total_score, 6) DESC, net_sales_lc DESC, division_type, entity_key)::INT AS place,
    division_type, entity_key, supplier_name, net_sales_lc,
    total_score, operations_score, commercial_score, segment
FROM supplier_master
WHERE net_sales_lc > 10000 AND total_score IS NOT NULL
QUALIFY place <= 25
