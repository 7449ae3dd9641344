-- Batches in which a receipt or pick counts more than once, with and without the repeats.
WITH document AS (
    SELECT tier, company_id, material_batch, count(*) AS times, sum(coalesce(quantity, 0)) AS every, any_value(coalesce(quantity, 0)) AS once
    FROM {{_goods_valued}}
    GROUP BY tier, company_id, material_batch, direction, CASE WHEN direction = 'receipt' THEN document_id ELSE line_id END, place
)
SELECT tier, company_id, material_batch, CAST(sum(times) AS BIGINT) AS movements, count(*) AS documents,
       sum(every) AS ledger_quantity, sum(once) AS document_quantity, sum(every) - sum(once) AS overcount
FROM document
GROUP BY tier, company_id, material_batch
HAVING max(times) > 1
