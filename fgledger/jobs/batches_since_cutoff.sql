-- Work orders of the counted types planned on or after the cutoff.
SELECT * FROM batch_workorders
WHERE workorder_type IN ('out_product', 'trial_product')
  AND plan_begin_date >= TIMESTAMP '${cutoff} 00:00:00'
