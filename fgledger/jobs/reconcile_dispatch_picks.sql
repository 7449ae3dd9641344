-- Return lines whose non-NULL pick quantities do not sum to the line quantity.
SELECT DISTINCT id, warehouse_id, qty, picked_qty, CAST(qty - picked_qty AS DECIMAL(29, 4)) AS diff
FROM (
    SELECT id, warehouse_id, qty,
           CAST(list_sum(list_transform(list_filter(picks, lambda p: p.qty IS NOT NULL), lambda p: p.qty)) AS DECIMAL(28, 4)) AS picked_qty
    FROM dispatch_lines
)
WHERE qty IS DISTINCT FROM picked_qty
