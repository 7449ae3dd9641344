-- Archive rows of receipt lines held in their own online warehouse's archive.
SELECT * FROM asn_lines
WHERE archive_shard = warehouse_id
  AND archive_shard IN (SELECT enterprise_id FROM site_registry WHERE enterprise_id IS NOT NULL)
