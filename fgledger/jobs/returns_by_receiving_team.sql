-- Returns of the same goods, charged to teams by what each received of them.
WITH moved AS (
    SELECT company_id, material_id, material_batch, s.team_id AS team,
           coalesce(sum(quantity) FILTER (direction = 'receipt'), 0) AS received,
           coalesce(sum(quantity) FILTER (direction = 'return'), 0) AS returned
    FROM {{_goods_valued}} m LEFT JOIN shift_teams s ON s.id = m.team_id
    GROUP BY ALL
), goods AS (
    SELECT company_id, material_id, material_batch, sum(received) AS received, sum(returned) AS returned FROM moved GROUP BY ALL
)
SELECT team, CAST(sum(m.received) AS DECIMAL(38, 4)) AS received, CAST(sum(m.returned) AS DECIMAL(38, 4)) AS returned_named,
       sum(CASE WHEN g.received > 0 THEN CAST(g.returned AS DOUBLE) * m.received / g.received ELSE m.returned END) AS returned_charged
FROM moved m JOIN goods g USING (company_id, material_id, material_batch)
GROUP BY team
