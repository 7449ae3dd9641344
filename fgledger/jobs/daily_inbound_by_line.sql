-- Daily inbound per production line with a running total per line.
SELECT date, production_line, quantity, hourly_output, c_lot_quantity,
       CAST(sum(quantity) OVER (PARTITION BY production_line ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 4)) AS running_quantity,
       ledger_rows
FROM (SELECT date, production_line, CAST(sum(quantity) AS DECIMAL(38, 4)) AS quantity,
             CAST(sum(hourly_output) AS DECIMAL(38, 8)) AS hourly_output,
             CAST(sum(c_lot_quantity) AS DECIMAL(38, 4)) AS c_lot_quantity, count(*) AS ledger_rows
      FROM {{_ledger_both}} GROUP BY ALL)
