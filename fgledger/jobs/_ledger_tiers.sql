-- Both ledger tiers with tier in front; the run time is the jobs' fixed one.
SELECT g.tier, g.company_id, i.code AS material_code, i.name AS material_name, g.material_id,
       i.item_type AS material_type, g.material_batch, g.quantity, g.date, g.production_line,
       g.team_id, s.team_code, s.team_name, g.org_code, o.name AS org_name, o.company_code,
       o.company_name, g.allow_val_range, g.allow_val_range1,
       '1' AS validflag, 'rbac_user_superuser' AS valid_user, CAST(NULL AS TIMESTAMP) AS valid_date,
       'rbac_user_superuser' AS using_user, CAST(NULL AS TIMESTAMP) AS using_date,
       'root' AS tenant_id, 'rbac_user_superuser' AS create_user,
       TIMESTAMP '${run_ts}' AS create_date, 'rbac_user_superuser' AS update_user,
       CAST(NULL AS TIMESTAMP) AS update_date,
       g.hourly_output, g.c_lot_quantity, g.plan_begin_date, g.workorder_type
FROM (
    SELECT tier, company_id, material_id, material_batch, production_line, team_id, org_code,
           allow_val_range, allow_val_range1,
           CAST(sum(quantity) AS DECIMAL(28, 4)) AS quantity,
           CAST(sum(hourly_output) AS DECIMAL(38, 8)) AS hourly_output,
           CAST(sum(c_lot_qty) AS DECIMAL(28, 4)) AS c_lot_quantity,
           min({'p': plan_begin_date, 't': workorder_type}).p AS plan_begin_date,
           min({'p': plan_begin_date, 't': workorder_type}).t AS workorder_type,
           CAST(min(plan_begin_date) AS DATE) AS date
    FROM {{_movements}}
    GROUP BY tier, company_id, material_id, material_batch, production_line, team_id, org_code,
             allow_val_range, allow_val_range1
) g
LEFT JOIN item_master i ON i.id = g.material_id
LEFT JOIN inventory_orgs o ON o.id = i.org_id
LEFT JOIN shift_teams s ON s.id = g.team_id
