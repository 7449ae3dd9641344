-- Cost coefficient per material through its cost class, exact match.
SELECT m.id AS material_id, pc.allow_val_range, c.hourly_output
FROM item_master m
LEFT JOIN item_props pc ON pc.item_id = m.id AND pc.ext_prop_name = '费用系数'
LEFT JOIN cost_coefficients c ON c.share_type_name = pc.allow_val_range
