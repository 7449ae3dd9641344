-- Finished goods lacking a cost class or a process class.
SELECT * FROM (
    SELECT m.id AS material_id,
        NOT EXISTS (SELECT 1 FROM item_props p WHERE p.item_id = m.id AND p.ext_prop_name = '费用系数' AND p.allow_val_range IS NOT NULL) AS missing_cost_class,
        NOT EXISTS (SELECT 1 FROM item_props p WHERE p.item_id = m.id AND p.ext_prop_name = '工艺分类' AND p.allow_val_range IS NOT NULL) AS missing_process_class
    FROM item_master m WHERE m.item_type = 'FG'
) WHERE missing_cost_class OR missing_process_class
