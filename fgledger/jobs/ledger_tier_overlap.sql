-- Grains present in both tiers.
SELECT l.company_id, l.material_id, l.material_batch, l.production_line, l.team_id, l.org_code,
       l.allow_val_range, l.allow_val_range1, l.quantity AS live_quantity, a.quantity AS archive_quantity,
       CAST(l.quantity + a.quantity AS DECIMAL(29, 4)) AS net_quantity
FROM (SELECT * FROM {{ledger_grain_sums}} WHERE tier = 'live') l
JOIN (SELECT * FROM {{ledger_grain_sums}} WHERE tier = 'archive') a
  ON l.company_id IS NOT DISTINCT FROM a.company_id AND l.material_id IS NOT DISTINCT FROM a.material_id
 AND l.material_batch IS NOT DISTINCT FROM a.material_batch AND l.production_line IS NOT DISTINCT FROM a.production_line
 AND l.team_id IS NOT DISTINCT FROM a.team_id AND l.org_code IS NOT DISTINCT FROM a.org_code
 AND l.allow_val_range IS NOT DISTINCT FROM a.allow_val_range AND l.allow_val_range1 IS NOT DISTINCT FROM a.allow_val_range1
