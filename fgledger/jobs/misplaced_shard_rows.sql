-- Archive rows stored in another warehouse's archive.
SELECT 'asn_lines' AS table_name, archive_shard, warehouse_id, count(*) AS rows FROM asn_lines
WHERE archive_shard IS NOT NULL AND archive_shard <> warehouse_id GROUP BY ALL
UNION ALL
SELECT 'asn_receipts', archive_shard, warehouse_id, count(*) FROM asn_receipts
WHERE archive_shard IS NOT NULL AND archive_shard <> warehouse_id GROUP BY ALL
UNION ALL
SELECT 'dispatch_lines', archive_shard, warehouse_id, count(*) FROM dispatch_lines
WHERE archive_shard IS NOT NULL AND archive_shard <> warehouse_id GROUP BY ALL
UNION ALL
SELECT 'stock_lots', archive_shard, warehouse_id, count(*) FROM stock_lots
WHERE archive_shard IS NOT NULL AND archive_shard <> warehouse_id GROUP BY ALL
