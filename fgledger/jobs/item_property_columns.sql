-- Cost class and process class per material; repeated values multiply rows.
SELECT m.id AS material_id, pc.allow_val_range AS allow_val_range, pp.allow_val_range AS allow_val_range1
FROM item_master m
LEFT JOIN item_props pc ON pc.item_id = m.id AND pc.ext_prop_name = '费用系数'
LEFT JOIN item_props pp ON pp.item_id = m.id AND pp.ext_prop_name = '工艺分类'
