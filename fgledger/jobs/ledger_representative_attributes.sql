-- The least (planned start, work-order type) pair of each tier and grain.
SELECT tier, company_id, material_id, material_batch, production_line, team_id, org_code,
       allow_val_range, allow_val_range1,
       min({'p': plan_begin_date, 't': workorder_type}).p AS plan_begin_date,
       min({'p': plan_begin_date, 't': workorder_type}).t AS workorder_type,
       CAST(min(plan_begin_date) AS DATE) AS date,
       count(DISTINCT plan_begin_date) AS candidate_dates
FROM {{_movements}}
GROUP BY ALL
