-- Net quantity and weighted output per team, over its shifts.
SELECT s.team_id AS team, min(s.team_code) AS team_code, CAST(sum(l.quantity) AS DECIMAL(38, 4)) AS quantity,
       CAST(sum(l.hourly_output) AS DECIMAL(38, 8)) AS hourly_output, count(DISTINCT l.team_id) AS shifts
FROM {{_ledger_both}} l LEFT JOIN shift_teams s ON s.id = l.team_id
GROUP BY s.team_id
