-- Cost classes without a coefficient; whether trimming spaces finds one.
SELECT p.allow_val_range, count(DISTINCT p.item_id) AS items,
       bool_or(EXISTS (SELECT 1 FROM cost_coefficients c WHERE c.share_type_name = trim(p.allow_val_range))) AS matches_after_trim
FROM item_props p
WHERE p.ext_prop_name = '费用系数' AND p.allow_val_range IS NOT NULL
  AND p.allow_val_range NOT IN (SELECT share_type_name FROM cost_coefficients)
GROUP BY p.allow_val_range
