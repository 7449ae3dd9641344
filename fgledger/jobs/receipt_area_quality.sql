-- Each receipt's area flag and qualified quantity.
SELECT r.id AS receipt_id, a.is_ng_sub_library,
       CAST(CASE WHEN a.is_ng_sub_library = '0' THEN r.receive_qty ELSE 0 END AS DECIMAL(18, 4)) AS c_lot_qty
FROM asn_receipts r
LEFT JOIN storage_areas a ON a.org_id = r.warehouse_id AND a.warehouse_id = r.warehouse_id
                         AND a.code = r.lot_att02 AND a.inv_org_code = r.cargo_owner_code
