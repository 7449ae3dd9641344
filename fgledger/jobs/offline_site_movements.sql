-- Activity of warehouses missing from the online registry.
WITH online AS (SELECT enterprise_id FROM site_registry WHERE enterprise_id IS NOT NULL),
r AS (SELECT warehouse_id, count(*) AS receipts, CAST(sum(receive_qty) AS DECIMAL(28, 4)) AS receipt_qty
      FROM asn_receipts WHERE warehouse_id NOT IN (SELECT enterprise_id FROM online) GROUP BY warehouse_id),
d AS (SELECT warehouse_id, count(*) AS return_lines
      FROM dispatch_lines WHERE warehouse_id NOT IN (SELECT enterprise_id FROM online) GROUP BY warehouse_id)
SELECT coalesce(r.warehouse_id, d.warehouse_id) AS warehouse_id, coalesce(r.receipts, 0) AS receipts,
       r.receipt_qty, coalesce(d.return_lines, 0) AS return_lines
FROM r FULL OUTER JOIN d ON r.warehouse_id = d.warehouse_id
