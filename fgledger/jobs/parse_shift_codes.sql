-- Typed shift id of each receipt and whether it names a scheduled shift.
SELECT r.id, r.lot_att23, r.shift_id, (s.id IS NOT NULL) AS known
FROM (SELECT id, lot_att23,
             CASE WHEN regexp_full_match(trim(lot_att23), '-?[0-9]+')
                  THEN TRY_CAST(trim(lot_att23) AS BIGINT) END AS shift_id
      FROM asn_receipts) r
LEFT JOIN shift_teams s ON s.id = r.shift_id
