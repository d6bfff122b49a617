-- Every supplier of a SKU in a market, with the dimensions that go with it.
SELECT DISTINCT global_entity_id, sku, supplier_id, principal_supplier_id, brand_owner_name,
    brand_name, level_one, level_two, level_three, front_facing_level_one, front_facing_level_two
FROM product_master
