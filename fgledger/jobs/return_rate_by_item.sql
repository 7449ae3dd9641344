-- Received and returned quantity per material and their ratio.
SELECT material_id, received, returned,
       CASE WHEN received <> 0 THEN CAST(returned AS DOUBLE) / CAST(received AS DOUBLE) END AS return_rate
FROM (SELECT material_id,
             CAST(coalesce(sum(quantity) FILTER (WHERE direction = 'receipt'), 0) AS DECIMAL(38, 4)) AS received,
             CAST(coalesce(-sum(quantity) FILTER (WHERE direction = 'return'), 0) AS DECIMAL(38, 4)) AS returned
      FROM {{_signed}} GROUP BY material_id)
