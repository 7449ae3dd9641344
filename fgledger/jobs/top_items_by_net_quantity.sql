-- Top ten materials by net quantity per warehouse, ties by material id.
SELECT company_id, CAST(rank AS INTEGER) AS rank, material_id, quantity FROM (
    SELECT company_id, material_id, quantity,
           row_number() OVER (PARTITION BY company_id ORDER BY quantity DESC, material_id ASC) AS rank
    FROM (SELECT company_id, material_id, CAST(sum(quantity) AS DECIMAL(38, 4)) AS quantity
          FROM {{_ledger_both}} GROUP BY ALL)
    WHERE quantity IS NOT NULL
) WHERE rank <= 10
