-- Counted lines times the qualifying work orders of their batch.
SELECT l.id AS line_id, b.source_code, b.plan_begin_date, b.workorder_type
FROM asn_lines l JOIN batch_workorders b ON b.material_batch = l.incoming_batch
WHERE l.type_id IN ('WGRK', 'CJ_RK_OTHER')
  AND b.workorder_type IN ('out_product', 'trial_product')
  AND b.plan_begin_date >= TIMESTAMP '${cutoff} 00:00:00'
