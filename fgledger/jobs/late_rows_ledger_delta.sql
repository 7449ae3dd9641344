-- Grains whose net quantity differs between receipts exported by 2026-04-01
-- (returns all kept) and the full data; a missing grain counts as NULL.
WITH before AS (
    SELECT tier, company_id, material_id, material_batch, production_line, team_id, org_code,
           allow_val_range, allow_val_range1, CAST(sum(quantity) AS DECIMAL(28, 4)) AS quantity
    FROM {{_goods_valued}} WHERE direction = 'return' OR exported <= TIMESTAMP '2026-04-01 00:00:00'
    GROUP BY ALL
), after AS (
    SELECT tier, company_id, material_id, material_batch, production_line, team_id, org_code,
           allow_val_range, allow_val_range1, quantity FROM {{ledger_grain_sums}}
)
SELECT coalesce(a.tier, b.tier) AS tier, coalesce(a.company_id, b.company_id) AS company_id,
       coalesce(a.material_id, b.material_id) AS material_id,
       coalesce(a.material_batch, b.material_batch) AS material_batch,
       coalesce(a.production_line, b.production_line) AS production_line,
       coalesce(a.team_id, b.team_id) AS team_id, coalesce(a.org_code, b.org_code) AS org_code,
       coalesce(a.allow_val_range, b.allow_val_range) AS allow_val_range,
       coalesce(a.allow_val_range1, b.allow_val_range1) AS allow_val_range1,
       b.quantity AS quantity_before, a.quantity AS quantity_after,
       CAST(coalesce(a.quantity, 0) - coalesce(b.quantity, 0) AS DECIMAL(29, 4)) AS delta
FROM after a FULL OUTER JOIN before b
  ON a.tier = b.tier AND a.company_id IS NOT DISTINCT FROM b.company_id
 AND a.material_id IS NOT DISTINCT FROM b.material_id AND a.material_batch IS NOT DISTINCT FROM b.material_batch
 AND a.production_line IS NOT DISTINCT FROM b.production_line AND a.team_id IS NOT DISTINCT FROM b.team_id
 AND a.org_code IS NOT DISTINCT FROM b.org_code AND a.allow_val_range IS NOT DISTINCT FROM b.allow_val_range
 AND a.allow_val_range1 IS NOT DISTINCT FROM b.allow_val_range1
WHERE a.quantity IS DISTINCT FROM b.quantity
