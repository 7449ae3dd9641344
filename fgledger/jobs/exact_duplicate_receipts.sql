-- Receipt ids exported more than once.
SELECT id, count(*) AS copies, min(warehouse_id) AS warehouse_id, min(receive_qty) AS receive_qty,
       CAST(min(receive_qty) * (count(*) - 1) AS DECIMAL(38, 4)) AS extra_qty
FROM asn_receipts GROUP BY id HAVING count(*) > 1
