SELECT global_entity_id, root_account_id, principal_supplier_id, account_id, supplier_id,
    len(descendants) AS family_size
FROM supplier_hierarchy
WHERE supplier_id IS NOT NULL
