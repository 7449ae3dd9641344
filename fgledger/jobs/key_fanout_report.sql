-- Values of keys meant to be unique that more than one row holds.
SELECT 'batch_workorders' AS table_name, coalesce(material_batch, '') AS key_text, count(*) AS rows
FROM batch_workorders GROUP BY material_batch HAVING count(*) > 1
UNION ALL
SELECT 'stock_lots', concat_ws('|', coalesce(warehouse_id, ''), coalesce(lot_code, ''), coalesce(archive_shard, '')), count(*)
FROM stock_lots GROUP BY warehouse_id, lot_code, archive_shard HAVING count(*) > 1
UNION ALL
SELECT 'storage_areas', concat_ws('|', coalesce(org_id, ''), coalesce(warehouse_id, ''), coalesce(code, ''), coalesce(inv_org_code, '')), count(*)
FROM storage_areas GROUP BY org_id, warehouse_id, code, inv_org_code HAVING count(*) > 1
UNION ALL
SELECT 'item_props', concat_ws('|', coalesce(CAST(item_id AS VARCHAR), ''), coalesce(ext_prop_name, '')), count(*)
FROM item_props GROUP BY item_id, ext_prop_name HAVING count(*) > 1
UNION ALL
SELECT 'inventory_orgs', coalesce(inv_org_code, ''), count(*)
FROM inventory_orgs GROUP BY inv_org_code HAVING count(*) > 1
UNION ALL
SELECT 'item_master', concat_ws('|', coalesce(factory_id, ''), coalesce(code, ''), coalesce(cargo_owner_code, '')), count(*)
FROM item_master GROUP BY factory_id, code, cargo_owner_code HAVING count(*) > 1
