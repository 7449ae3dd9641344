-- Picks with the area and owner of their lot record (same warehouse and tier).
SELECT d.id AS line_id, d.p.pick_id, d.p.lot_code, s.lot_att02 AS area, s.cargo_owner_code AS lot_owner
FROM (SELECT id, warehouse_id, archive_shard, unnest(picks) AS p FROM dispatch_lines) d
JOIN stock_lots s ON s.warehouse_id = d.warehouse_id AND s.lot_code = d.p.lot_code
                 AND s.archive_shard IS NOT DISTINCT FROM d.archive_shard
