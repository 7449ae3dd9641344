-- Live finished-goods receipts per online warehouse, material and batch.
SELECT l.warehouse_id AS company_id, i.id AS material_id, l.incoming_batch AS material_batch,
       CAST(sum(r.receive_qty) AS DECIMAL(28, 4)) AS quantity
FROM asn_lines l
JOIN asn_receipts r ON r.asn_detail_id = l.id AND r.warehouse_id = l.warehouse_id
JOIN batch_workorders b ON b.material_batch = l.incoming_batch
JOIN inventory_orgs o ON o.inv_org_code = l.cargo_owner_code
JOIN item_master i ON i.factory_id = l.warehouse_id AND i.code = r.item_code
                  AND i.cargo_owner_code = r.cargo_owner_code AND i.org_id = o.id AND i.item_type = 'FG'
WHERE l.archive_shard IS NULL AND r.archive_shard IS NULL
  AND l.type_id IN ('WGRK', 'CJ_RK_OTHER')
  AND l.warehouse_id IN (SELECT enterprise_id FROM site_registry WHERE enterprise_id IS NOT NULL)
  AND b.workorder_type IN ('out_product', 'trial_product')
  AND b.plan_begin_date >= TIMESTAMP '${cutoff} 00:00:00'
GROUP BY ALL
