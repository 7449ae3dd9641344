-- Receipts by the first reason they fall out of the ledger.
WITH r AS (
    SELECT r.receive_qty,
        CASE
            WHEN l.id IS NULL THEN 'no_line'
            WHEN l.type_id IS NULL OR l.type_id NOT IN ('WGRK', 'CJ_RK_OTHER') THEN 'uncounted_type'
            WHEN l.warehouse_id NOT IN (SELECT enterprise_id FROM site_registry WHERE enterprise_id IS NOT NULL) THEN 'offline_warehouse'
            WHEN r.archive_shard IS NOT NULL AND r.archive_shard <> l.warehouse_id THEN 'misplaced_shard'
            WHEN NOT EXISTS (SELECT 1 FROM batch_workorders b WHERE b.material_batch = l.incoming_batch
                             AND b.workorder_type IN ('out_product', 'trial_product')
                             AND b.plan_begin_date >= TIMESTAMP '${cutoff} 00:00:00') THEN 'no_qualifying_batch'
            WHEN NOT EXISTS (SELECT 1 FROM inventory_orgs o WHERE o.inv_org_code = l.cargo_owner_code) THEN 'unknown_org'
            WHEN NOT EXISTS (SELECT 1 FROM item_master i JOIN inventory_orgs o ON i.org_id = o.id
                             WHERE i.factory_id = l.warehouse_id AND i.code = r.item_code
                               AND i.cargo_owner_code = r.cargo_owner_code AND o.inv_org_code = l.cargo_owner_code
                               AND i.item_type = 'FG') THEN 'no_fg_item'
            ELSE 'kept'
        END AS reason
    FROM asn_receipts r
    LEFT JOIN asn_lines l ON l.id = r.asn_detail_id AND l.warehouse_id = r.warehouse_id
                         AND l.archive_shard IS NOT DISTINCT FROM r.archive_shard
)
SELECT reason, count(*) AS receipts, CAST(sum(receive_qty) AS DECIMAL(28, 4)) AS quantity FROM r GROUP BY reason
