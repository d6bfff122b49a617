-- The name and principal of every supplier in the product master.
SELECT DISTINCT global_entity_id, supplier_id, supplier_name, principal_supplier_id
FROM product_master
