-- Per warehouse, the sorted non-NULL received quantities, the reference the
-- approximate quantiles are held to (rank within 1% of the exact rank).
SELECT warehouse_id, count(receive_qty) AS receipts,
       list_sort(list(CAST(receive_qty AS DOUBLE)) FILTER (WHERE receive_qty IS NOT NULL)) AS sorted_qty
FROM asn_receipts GROUP BY warehouse_id
