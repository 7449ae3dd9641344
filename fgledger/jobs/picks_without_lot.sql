-- Picks whose lot has no record in the line's warehouse and tier.
SELECT DISTINCT d.id AS line_id, d.p.pick_id, d.p.lot_code, d.p.qty, d.warehouse_id
FROM (SELECT id, warehouse_id, archive_shard, unnest(picks) AS p FROM dispatch_lines) d
WHERE NOT EXISTS (SELECT 1 FROM stock_lots s WHERE s.warehouse_id = d.warehouse_id AND s.lot_code = d.p.lot_code
                  AND s.archive_shard IS NOT DISTINCT FROM d.archive_shard)
