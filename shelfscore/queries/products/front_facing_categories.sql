WITH stores AS (
    SELECT global_entity_id, sku, unnest(vendor_products) AS store FROM catalog_products
), levels AS (
    SELECT *, unnest(store.categories) AS category FROM stores
), votes AS (
    SELECT *, unnest(category.category_details) AS detail FROM levels
), tallies AS (
    SELECT global_entity_id, sku, category.category_level AS depth,
        detail.category_name_local AS name, count(DISTINCT store.platform_vendor_id) AS support
    FROM votes WHERE detail.is_primary_category AND category.category_level IN (1, 2)
    GROUP BY ALL
), winners AS (
    SELECT * FROM tallies
    QUALIFY 1 = row_number() OVER (
        PARTITION BY global_entity_id, sku, depth ORDER BY support DESC, name NULLS FIRST)
)
SELECT global_entity_id, sku,
    coalesce(max(name) FILTER (depth = 1), '_unknown_') AS front_facing_level_one,
    coalesce(max(name) FILTER (depth = 2), '_unknown_') AS front_facing_level_two,
    coalesce(max(support) FILTER (depth = 1), 0) AS support_one,
    coalesce(max(support) FILTER (depth = 2), 0) AS support_two
FROM winners GROUP BY ALL
