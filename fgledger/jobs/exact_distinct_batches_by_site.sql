-- Exact distinct batches and line counts per warehouse, the reference the
-- approximate count is held to (within 5%).
SELECT warehouse_id, CAST(count(DISTINCT incoming_batch) AS DOUBLE) AS distinct_batches, count(*) AS lines
FROM asn_lines GROUP BY warehouse_id
