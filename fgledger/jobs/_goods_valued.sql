-- Goods moved at online sites, with their material, planned batch, shift and value.
WITH material AS (
    SELECT item.factory_id AS site, item.code AS item, item.cargo_owner_code AS item_owner, org.inv_org_code AS org_code, item.id
    FROM item_master item JOIN inventory_orgs org ON org.id = item.org_id
    WHERE item.item_type = 'FG'
), cost_class AS (
    SELECT p.item_id AS id, p.allow_val_range AS class, k.hourly_output AS rate
    FROM item_props p LEFT JOIN cost_coefficients k ON k.share_type_name = p.allow_val_range
    WHERE p.ext_prop_name = '费用系数'
), process_class AS (
    SELECT item_id AS id, allow_val_range AS class FROM item_props WHERE ext_prop_name = '工艺分类'
), planned AS (
    SELECT material_batch AS batch, plan_begin_date, workorder_type, CASE WHEN validflag = '1' THEN region_name END AS production_line
    FROM batch_workorders
    WHERE plan_begin_date >= TIMESTAMP '${cutoff} 00:00:00' AND workorder_type IN ('out_product', 'trial_product')
), good_area AS (
    SELECT warehouse_id AS site, code AS area, inv_org_code AS area_owner, 1 AS good
    FROM storage_areas WHERE org_id = warehouse_id AND is_ng_sub_library = '0'
)
SELECT g.direction, g.line_id, g.document_id, g.place, g.exported, CASE WHEN g.shard IS NULL THEN 'live' ELSE 'archive' END AS tier, g.site AS company_id, material.id AS material_id,
       g.batch AS material_batch, planned.production_line, shift.id AS team_id, g.org_code,
       cost_class.class AS allow_val_range, process_class.class AS allow_val_range1,
       CAST(g.moved AS DECIMAL(18, 4)) AS quantity, CAST(g.moved * cost_class.rate AS DECIMAL(29, 8)) AS hourly_output,
       CAST(CASE WHEN good_area.good = 1 THEN g.moved ELSE 0 END AS DECIMAL(18, 4)) AS c_lot_qty, planned.plan_begin_date, planned.workorder_type
FROM {{_goods_moved}} g
JOIN planned USING (batch)
JOIN material USING (site, item, item_owner, org_code)
LEFT JOIN cost_class ON cost_class.id = material.id
LEFT JOIN process_class ON process_class.id = material.id
LEFT JOIN good_area USING (site, area, area_owner)
LEFT JOIN shift_teams shift ON regexp_full_match(trim(g.shift_text), '-?[0-9]+') AND shift.id = TRY_CAST(trim(g.shift_text) AS BIGINT)
WHERE g.site IN (SELECT enterprise_id FROM site_registry WHERE enterprise_id IS NOT NULL)
  AND (g.shard IS NULL OR g.shard = g.site)
