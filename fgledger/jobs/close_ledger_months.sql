-- The ledger's months before April 2026 as exported by then, and the changes since.
WITH reported AS (
    SELECT tier, company_id, material_id, material_batch, production_line, team_id, org_code, allow_val_range, allow_val_range1,
           CAST(date_trunc('month', min(plan_begin_date)) AS DATE) AS month,
           sum(quantity) AS quantity, sum(hourly_output) AS hourly_output, sum(c_lot_qty) AS c_lot_quantity
    FROM {{_goods_valued}} WHERE exported <= TIMESTAMP '2026-04-01 00:00:00'
    GROUP BY ALL
    HAVING min(plan_begin_date) < TIMESTAMP '2026-04-01 00:00:00'
), now AS (
    SELECT tier, company_id, material_id, material_batch, production_line, team_id, org_code, allow_val_range, allow_val_range1,
           CAST(date_trunc('month', min(plan_begin_date)) AS DATE) AS month,
           sum(quantity) AS quantity, sum(hourly_output) AS hourly_output, sum(c_lot_qty) AS c_lot_quantity
    FROM {{_goods_valued}}
    GROUP BY ALL
), later AS (
    SELECT n.* EXCLUDE (month, quantity, hourly_output, c_lot_quantity), greatest(n.month, DATE '2026-04-01') AS month, r.tier IS NOT NULL AS closed,
           coalesce(n.quantity, 0) - coalesce(r.quantity, 0) AS quantity,
           coalesce(n.hourly_output, 0) - coalesce(r.hourly_output, 0) AS hourly_output,
           coalesce(n.c_lot_quantity, 0) - coalesce(r.c_lot_quantity, 0) AS c_lot_quantity
    FROM now n LEFT JOIN reported r
      ON r.tier = n.tier AND r.company_id = n.company_id AND r.material_id = n.material_id AND r.material_batch = n.material_batch
     AND r.production_line IS NOT DISTINCT FROM n.production_line AND r.team_id IS NOT DISTINCT FROM n.team_id
     AND r.org_code = n.org_code AND r.allow_val_range IS NOT DISTINCT FROM n.allow_val_range
     AND r.allow_val_range1 IS NOT DISTINCT FROM n.allow_val_range1
)
SELECT tier, company_id, material_id, material_batch, production_line, team_id, org_code, allow_val_range, allow_val_range1,
       'closed' AS entry, month, quantity, hourly_output, c_lot_quantity
FROM reported
UNION ALL
SELECT tier, company_id, material_id, material_batch, production_line, team_id, org_code, allow_val_range, allow_val_range1,
       'open', month, quantity, hourly_output, c_lot_quantity
FROM later WHERE NOT closed OR quantity <> 0 OR hourly_output <> 0 OR c_lot_quantity <> 0
