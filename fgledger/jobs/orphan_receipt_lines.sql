-- Receipt lines without a receipt of the same warehouse and tier.
SELECT id, warehouse_id, type_id, incoming_batch, archive_shard FROM asn_lines l
WHERE NOT EXISTS (SELECT 1 FROM asn_receipts r WHERE r.asn_detail_id = l.id AND r.warehouse_id = l.warehouse_id
                  AND r.archive_shard IS NOT DISTINCT FROM l.archive_shard)
