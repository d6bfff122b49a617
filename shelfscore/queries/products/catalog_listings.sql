WITH stores AS (
    SELECT *, unnest(vendor_products) AS store FROM catalog_products
), candidates AS (
    SELECT global_entity_id, sku, store.warehouse_id, pim_product_id, product_name,
        brand_name AS raw_brand_name, chain_product_created_at_utc AS created_at,
        unnest(if(len(master_categories) > 0, master_categories, [NULL])) AS category
    FROM stores WHERE store.warehouse_id <> ''
)
SELECT global_entity_id, sku, warehouse_id, pim_product_id, product_name, raw_brand_name,
    coalesce(nullif(lower(raw_brand_name), 'unbranded'), '_unknown_') AS brand_name,
    level_zero, level_one, level_two, level_three,
    coalesce(created_at::DATE, DATE '1999-01-01') AS updated_at
FROM candidates
JOIN category_tree ON raw_level_one IS NOT DISTINCT FROM category.master_category_names.level_one
    AND raw_level_two IS NOT DISTINCT FROM category.master_category_names.level_two
    AND raw_level_three IS NOT DISTINCT FROM category.master_category_names.level_three
QUALIFY 1 = row_number() OVER (
    PARTITION BY global_entity_id, sku, warehouse_id
    ORDER BY created_at DESC, raw_level_one, raw_level_two, raw_level_three,
        raw_brand_name, pim_product_id, product_name)
