-- Control totals per tier.
SELECT g.tier, m.movements, count(*) AS ledger_rows, CAST(sum(g.quantity) AS DECIMAL(38, 4)) AS quantity,
       CAST(sum(g.hourly_output) AS DECIMAL(38, 8)) AS hourly_output,
       CAST(sum(g.c_lot_quantity) AS DECIMAL(38, 4)) AS c_lot_quantity,
       count(*) FILTER (WHERE g.quantity < 0) AS negative_rows, count(*) FILTER (WHERE g.quantity = 0) AS zero_rows
FROM {{ledger_grain_sums}} g
JOIN (SELECT tier, count(*) AS movements FROM {{_movements}} GROUP BY tier) m ON m.tier = g.tier
GROUP BY g.tier, m.movements
