-- Counted work orders planned since the cutoff whose batch has no receipt of more than nothing.
SELECT source_code, material_batch, workorder_type, plan_begin_date, CASE WHEN validflag = '1' THEN region_name END AS production_line
FROM batch_workorders b
WHERE workorder_type IN ('out_product', 'trial_product') AND plan_begin_date >= TIMESTAMP '${cutoff} 00:00:00'
  AND NOT EXISTS (
    SELECT 1 FROM asn_lines l JOIN asn_receipts r ON r.asn_detail_id = l.id AND r.warehouse_id = l.warehouse_id
    WHERE l.incoming_batch = b.material_batch AND l.type_id IN ('WGRK', 'CJ_RK_OTHER')
      AND r.archive_shard IS NOT DISTINCT FROM l.archive_shard AND r.receive_qty > 0)
