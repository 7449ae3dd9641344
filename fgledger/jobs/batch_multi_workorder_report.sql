-- Batches with two or more qualifying work orders.
SELECT material_batch, count(*) AS workorders, min(plan_begin_date) AS first_plan, max(plan_begin_date) AS last_plan,
       count(*) FILTER (WHERE validflag = '1') AS valid_workorders
FROM batch_workorders
WHERE workorder_type IN ('out_product', 'trial_product') AND plan_begin_date >= TIMESTAMP '${cutoff} 00:00:00'
  AND material_batch IS NOT NULL
GROUP BY material_batch HAVING count(*) >= 2
