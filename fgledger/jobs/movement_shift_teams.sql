-- Shift and team of each receipt from the shift id typed on it.
SELECT r.id AS receipt_id, s.id AS team_id, s.team_code, s.team_name
FROM asn_receipts r
LEFT JOIN shift_teams s
    ON s.id = CASE WHEN regexp_full_match(trim(r.lot_att23), '-?[0-9]+')
                   THEN TRY_CAST(trim(r.lot_att23) AS BIGINT) END
