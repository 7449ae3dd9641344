-- Return lines failing a check, with the first failed check.
SELECT id, reason FROM (
    SELECT d.id,
        CASE
            WHEN d.qty IS NULL THEN 'null_quantity'
            WHEN d.picks IS NULL OR len(d.picks) = 0 THEN 'no_picks'
            WHEN EXISTS (SELECT 1 FROM (SELECT unnest(d.picks) AS p) u
                         WHERE NOT EXISTS (SELECT 1 FROM stock_lots s WHERE s.warehouse_id = d.warehouse_id
                                           AND s.lot_code = u.p.lot_code
                                           AND s.archive_shard IS NOT DISTINCT FROM d.archive_shard)) THEN 'pick_without_lot'
            WHEN d.res_emp_code IS NOT NULL AND NOT regexp_full_match(trim(d.res_emp_code), '-?[0-9]+') THEN 'bad_shift_text'
        END AS reason
    FROM dispatch_lines d
) WHERE reason IS NOT NULL
