-- Monthly net inbound per warehouse.
SELECT company_id, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(sum(quantity) AS DECIMAL(38, 4)) AS quantity, CAST(sum(hourly_output) AS DECIMAL(38, 8)) AS hourly_output,
       CAST(sum(c_lot_quantity) AS DECIMAL(38, 4)) AS c_lot_quantity, count(*) AS ledger_rows,
       count(DISTINCT material_id) AS materials
FROM {{_ledger_both}} GROUP BY ALL
