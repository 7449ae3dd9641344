-- Share of net quantity in qualified storage per material.
SELECT material_id, quantity, c_lot_quantity,
       CASE WHEN quantity <> 0 THEN CAST(c_lot_quantity AS DOUBLE) / CAST(quantity AS DOUBLE) END AS qualified_share
FROM (SELECT material_id, CAST(sum(quantity) AS DECIMAL(38, 4)) AS quantity,
             CAST(sum(c_lot_quantity) AS DECIMAL(38, 4)) AS c_lot_quantity
      FROM {{_ledger_both}} GROUP BY material_id)
