-- Counted lines whose batch no work order knows, per batch.
WITH u AS (
    SELECT * FROM asn_lines l
    WHERE l.type_id IN ('WGRK', 'CJ_RK_OTHER') AND l.incoming_batch IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM batch_workorders b WHERE b.material_batch = l.incoming_batch)
)
SELECT u.incoming_batch, count(*) AS lines, count(DISTINCT u.warehouse_id) AS warehouses,
       CAST(sum(q.qty) AS DECIMAL(28, 4)) AS receipt_qty
FROM u LEFT JOIN (
    SELECT asn_detail_id, warehouse_id, archive_shard, sum(receive_qty) AS qty FROM asn_receipts GROUP BY ALL
) q ON q.asn_detail_id = u.id AND q.warehouse_id = u.warehouse_id AND q.archive_shard IS NOT DISTINCT FROM u.archive_shard
GROUP BY u.incoming_batch
