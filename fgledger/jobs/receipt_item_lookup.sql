-- Finished-goods material of each receipt through line, organisation and item.
SELECT r.id AS receipt_id, i.id AS material_id, i.code AS material_code, i.name AS material_name,
       i.item_type AS material_type
FROM asn_receipts r
JOIN asn_lines l ON r.asn_detail_id = l.id AND r.warehouse_id = l.warehouse_id
                AND r.archive_shard IS NOT DISTINCT FROM l.archive_shard
JOIN inventory_orgs o ON o.inv_org_code = l.cargo_owner_code
JOIN item_master i ON i.factory_id = l.warehouse_id AND i.code = r.item_code
                  AND i.cargo_owner_code = r.cargo_owner_code AND i.org_id = o.id AND i.item_type = 'FG'
