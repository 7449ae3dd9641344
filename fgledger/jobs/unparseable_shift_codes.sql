-- Shift texts naming no scheduled shift.
WITH t AS (
    SELECT 'receipt' AS source, lot_att23 AS shift_text FROM asn_receipts WHERE lot_att23 IS NOT NULL
    UNION ALL
    SELECT 'return', res_emp_code FROM dispatch_lines WHERE res_emp_code IS NOT NULL
)
SELECT source, shift_text,
       CASE WHEN regexp_full_match(trim(shift_text), '-?[0-9]+') THEN 'unknown_shift' ELSE 'not_integer' END AS reason,
       count(*) AS rows
FROM t
WHERE NOT EXISTS (SELECT 1 FROM shift_teams s WHERE s.id = CASE WHEN regexp_full_match(trim(shift_text), '-?[0-9]+')
                                                               THEN TRY_CAST(trim(shift_text) AS BIGINT) END)
GROUP BY ALL
