-- Received, returned and net quantity per batch.
SELECT material_batch, received, returned, CAST(received - returned AS DECIMAL(38, 4)) AS net, movements
FROM (SELECT material_batch,
             CAST(coalesce(sum(quantity) FILTER (WHERE direction = 'receipt'), 0) AS DECIMAL(38, 4)) AS received,
             CAST(coalesce(-sum(quantity) FILTER (WHERE direction = 'return'), 0) AS DECIMAL(38, 4)) AS returned,
             count(*) AS movements
      FROM {{_signed}} GROUP BY material_batch)
