-- Lines with their receipts; a line without receipts appears once with NULLs.
SELECT l.id AS line_id, r.id AS receipt_id, r.receive_qty
FROM asn_lines l
LEFT JOIN asn_receipts r ON r.asn_detail_id = l.id AND r.warehouse_id = l.warehouse_id
                        AND r.archive_shard IS NOT DISTINCT FROM l.archive_shard
