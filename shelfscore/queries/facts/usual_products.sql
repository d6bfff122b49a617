-- Per market and SKU, the product row that applies at warehouses without a row of their own.
SELECT * FROM product_master
QUALIFY 1 = row_number() OVER (
    PARTITION BY global_entity_id, sku ORDER BY updated_at DESC, warehouse_id)
