-- Receipt item codes matching an item only after trimming white space and upper-casing ASCII.
WITH c AS (
    SELECT item_code, count(*) AS receipts,
           translate(regexp_replace(item_code, '^\s+|\s+$', '', 'g'),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normalized
    FROM asn_receipts GROUP BY item_code
)
SELECT item_code, normalized, receipts FROM c
WHERE item_code NOT IN (SELECT code FROM item_master WHERE code IS NOT NULL)
  AND normalized IN (SELECT code FROM item_master WHERE code IS NOT NULL)
