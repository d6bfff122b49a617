WITH filed AS (
    SELECT global_entity_id, sku,
        unnest(if(len(master_categories) > 0, master_categories, [NULL])) AS category
    FROM catalog_products
), paths AS (
    SELECT category.master_category_names.level_one AS raw_level_one,
        category.master_category_names.level_two AS raw_level_two,
        category.master_category_names.level_three AS raw_level_three,
        count(DISTINCT (global_entity_id, sku)) AS sku_count
    FROM filed GROUP BY ALL
)
SELECT raw_level_one, raw_level_two, raw_level_three,
    CASE WHEN lower(raw_level_one) = 'bws' THEN 'BWS'
        WHEN raw_level_one IN ('Bread / Bakery', 'Dairy / Chilled / Eggs') THEN 'Fresh'
        WHEN raw_level_one = 'General Merchandise' THEN raw_level_one
        WHEN raw_level_one IN ('Beverages', 'Snacks') THEN 'Impulse'
        WHEN raw_level_one IN ('Home / Pet', 'Personal Care / Baby / Health', 'Smoking / Tobacco')
            THEN 'Non-Food Grocery'
        WHEN raw_level_one IN ('Frozen', 'Packaged Foods') THEN 'Packaged Food'
        WHEN raw_level_one IN ('Meat / Seafood', 'Produce', 'Ready To Consume') THEN 'Ultra Fresh'
        ELSE '_unknown_' END AS level_zero,
    if(raw_level_one IN ('', 'Bws'), 'BWS', coalesce(raw_level_one, '_unknown_')) AS level_one,
    CASE WHEN starts_with(raw_level_two, 'Apparel / Footwear')
            THEN 'Apparel / Footwear / Sports Equipment'
        WHEN starts_with(raw_level_two, 'Frozen Fruit / Vegetables')
            THEN 'Frozen Fruit / Vegetables / Potato'
        WHEN starts_with(raw_level_two, 'Prepared F&V') THEN 'Prepared F&V / Fresh Herbs'
        ELSE coalesce(nullif(raw_level_two, ''), '_unknown_') END AS level_two,
    coalesce(raw_level_three, '_unknown_') AS level_three,
    sku_count
FROM paths
