-- Shifts of team codes that name several teams in the schedule or its earlier exports.
WITH named AS (
    SELECT team_code, id AS shift_id, team_id FROM shift_teams
    UNION
    SELECT team_code, shift_id, team_id FROM shift_team_exports
)
SELECT team_code, shift_id, team_id, teams
FROM named JOIN (SELECT team_code, count(DISTINCT team_id) AS teams FROM named GROUP BY team_code) USING (team_code)
WHERE teams > 1
