-- One row per pick of each return line.
SELECT id AS line_id, p.pick_id, p.lot_code, p.qty
FROM (SELECT id, unnest(picks) AS p FROM dispatch_lines)
