-- The receipts that name a SKU, a warehouse and a real supplier.
SELECT * FROM po_receipts
WHERE sku IS NOT NULL AND warehouse_id IS NOT NULL AND supplier_id IS NOT NULL
    AND supplier_name NOT IN ('Test Vendor', 'Own Depot', 'House Fleet')
