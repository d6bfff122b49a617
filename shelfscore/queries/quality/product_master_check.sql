WITH conflicting AS (
    SELECT global_entity_id FROM product_master GROUP BY global_entity_id, sku, warehouse_id
    HAVING count(DISTINCT front_facing_level_one) > 1 OR count(DISTINCT front_facing_level_two) > 1
), markets AS (
    SELECT global_entity_id, count(*) AS row_count, count(DISTINCT sku) AS sku_count,
        count(DISTINCT supplier_id) AS supplier_count,
        count(*) FILTER (supplier_id = '_unknown_') AS unknown_supplier_rows,
        count(*) FILTER ('_unknown_' IN (front_facing_level_one, front_facing_level_two))
            AS unknown_category_rows,
        count(DISTINCT (sku, front_facing_level_one)) AS level_one_pairs,
        count(DISTINCT (sku, front_facing_level_two)) AS level_two_pairs
    FROM product_master GROUP BY ALL
)
SELECT m.*, coalesce(found, 0) AS conflicts,
    conflicts = 0 AND level_one_pairs = sku_count AND level_two_pairs = sku_count AS passed
FROM markets m
NATURAL LEFT JOIN (SELECT global_entity_id, count(*) AS found FROM conflicting GROUP BY ALL)
