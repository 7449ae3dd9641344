-- Net measures per tier and ledger grain; NULL keys group together.
SELECT tier, company_id, material_id, material_batch, production_line, team_id, org_code,
       allow_val_range, allow_val_range1,
       CAST(sum(quantity) AS DECIMAL(28, 4)) AS quantity,
       CAST(sum(hourly_output) AS DECIMAL(38, 8)) AS hourly_output,
       CAST(sum(c_lot_qty) AS DECIMAL(28, 4)) AS c_lot_quantity
FROM {{_movements}}
GROUP BY ALL
