-- Movements whose owner code differs between their documents.
WITH x AS (
    SELECT 'receipt' AS source, r.warehouse_id, r.receive_qty AS qty
    FROM asn_receipts r JOIN asn_lines l ON r.asn_detail_id = l.id AND r.warehouse_id = l.warehouse_id
                                        AND r.archive_shard IS NOT DISTINCT FROM l.archive_shard
    WHERE r.cargo_owner_code IS DISTINCT FROM l.cargo_owner_code
    UNION ALL
    SELECT 'return', d.warehouse_id, d.p.qty
    FROM (SELECT warehouse_id, archive_shard, cargo_owner_code, unnest(picks) AS p FROM dispatch_lines) d
    JOIN stock_lots s ON s.warehouse_id = d.warehouse_id AND s.lot_code = d.p.lot_code
                     AND s.archive_shard IS NOT DISTINCT FROM d.archive_shard
    WHERE s.cargo_owner_code IS DISTINCT FROM d.cargo_owner_code
)
SELECT source, warehouse_id, count(*) AS rows, CAST(sum(qty) AS DECIMAL(28, 4)) AS quantity FROM x GROUP BY ALL
