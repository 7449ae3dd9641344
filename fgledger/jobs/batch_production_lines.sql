-- Production line of each work order, only when valid.
SELECT source_code, material_batch, CASE WHEN validflag = '1' THEN region_name END AS production_line
FROM batch_workorders
