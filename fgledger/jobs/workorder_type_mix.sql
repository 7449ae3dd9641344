-- Work orders per type.
SELECT workorder_type, count(*) AS workorders, count(DISTINCT material_batch) AS batches,
       count(*) FILTER (WHERE plan_begin_date >= TIMESTAMP '${cutoff} 00:00:00') AS since_cutoff,
       count(*) FILTER (WHERE validflag = '1') AS valid
FROM batch_workorders GROUP BY workorder_type
