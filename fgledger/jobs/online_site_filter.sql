-- Receipts of online warehouses.
SELECT * FROM asn_receipts
WHERE warehouse_id IN (SELECT enterprise_id FROM site_registry WHERE enterprise_id IS NOT NULL)
