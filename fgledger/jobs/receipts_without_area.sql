-- Receipts without a known storage area, per warehouse.
SELECT warehouse_id, count(*) AS receipts, CAST(sum(receive_qty) AS DECIMAL(28, 4)) AS quantity
FROM asn_receipts r
WHERE NOT EXISTS (SELECT 1 FROM storage_areas a WHERE a.org_id = r.warehouse_id AND a.warehouse_id = r.warehouse_id
                  AND a.code = r.lot_att02 AND a.inv_org_code = r.cargo_owner_code)
GROUP BY warehouse_id
