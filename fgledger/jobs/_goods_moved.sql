-- Receipts on counted lines, and picks of completion returns with a lot record. Live and archive rows never meet.
SELECT 'receipt' AS direction, l.warehouse_id AS site, l.archive_shard AS shard, l.incoming_batch AS batch,
       r.item_code AS item, r.cargo_owner_code AS item_owner, l.cargo_owner_code AS org_code,
       r.lot_att23 AS shift_text, r.receive_qty AS moved, r.lot_att02 AS area, r.cargo_owner_code AS area_owner,
       r.update_time AS exported, l.id AS line_id, r.id AS document_id, 0 AS place
FROM asn_receipts r
JOIN asn_lines l ON l.id = r.asn_detail_id AND l.warehouse_id = r.warehouse_id AND l.archive_shard IS NOT DISTINCT FROM r.archive_shard
WHERE l.type_id IN ('WGRK', 'CJ_RK_OTHER')
UNION ALL
SELECT 'return', p.warehouse_id, p.archive_shard, p.erp_lot, p.item_code, p.cargo_owner_code, p.cargo_owner_code,
       p.res_emp_code, -p.pick.qty, s.lot_att02, s.cargo_owner_code, p.create_time,
       p.id, p.pick.pick_id, p.place
FROM (SELECT *, unnest(picks) AS pick, generate_subscripts(picks, 1) AS place FROM dispatch_lines WHERE receipt_large_category_code = 'WGTH') p
JOIN stock_lots s ON s.lot_code = p.pick.lot_code AND s.warehouse_id = p.warehouse_id AND s.archive_shard IS NOT DISTINCT FROM p.archive_shard
