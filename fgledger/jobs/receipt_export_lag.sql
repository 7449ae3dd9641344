-- Receipts per warehouse, those exported more than 7 days after receipt, and the longest delay in days.
SELECT warehouse_id, count(*) AS receipts,
       count(*) FILTER (WHERE update_time > receive_time + INTERVAL 7 DAY) AS late_receipts,
       CAST(max(epoch_us(update_time) - epoch_us(receive_time)) AS DOUBLE) / 86400e6 AS max_lag_days
FROM asn_receipts GROUP BY warehouse_id
