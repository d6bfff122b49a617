WITH products AS (
    SELECT DISTINCT pim_product_id, brand_name AS raw_brand_name,
        if(brand_name IS NULL OR lower(brand_name) = 'unbranded', '_unknown_',
            translate(lower(brand_name), ' _-&/\()[].,+', '')) AS brand_key
    FROM catalog_products
), records AS (
    SELECT *, coalesce(nullif(lower(brand_owner_name), 'unbranded'), '_unknown_') AS cleaned,
        if(brand_name IS NULL OR lower(brand_name) = 'unbranded', '_unknown_',
            translate(lower(brand_name), ' _-&/\()[].,+', '')) AS brand_key
    FROM pim_products
), matched AS (
    SELECT *,
        (SELECT max(cleaned) FROM records WHERE product_id = pim_product_id) AS by_id,
        (SELECT first(cleaned ORDER BY product_updated_at DESC, brand_owner_name) FROM records
            WHERE records.brand_key = products.brand_key
                AND brand_name IS NOT NULL AND brand_owner_name IS NOT NULL) AS by_brand
    FROM products
)
SELECT pim_product_id, raw_brand_name, brand_key,
    coalesce(by_id, by_brand, '_unknown_') AS brand_owner_name,
    if(by_id IS NOT NULL, 'id', if(by_brand IS NOT NULL, 'brand', 'none')) AS matched_by
FROM matched
