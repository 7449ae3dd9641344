-- What each receipt and pick adds to each ledger row.
SELECT direction AS source, line_id, document_id, tier, company_id, material_id, material_batch, production_line, team_id, org_code,
       allow_val_range, allow_val_range1, count(*) AS times_counted, sum(quantity) AS quantity,
       sum(hourly_output) AS hourly_output, sum(c_lot_qty) AS c_lot_quantity
FROM {{_goods_valued}}
GROUP BY ALL
