-- Receipts failing a check, with the first failed check.
SELECT id, reason FROM (
    SELECT r.id,
        CASE
            WHEN r.receive_qty IS NULL THEN 'null_quantity'
            WHEN r.lot_att23 IS NOT NULL AND NOT regexp_full_match(trim(r.lot_att23), '-?[0-9]+') THEN 'bad_shift_text'
            WHEN NOT EXISTS (SELECT 1 FROM asn_lines l WHERE l.id = r.asn_detail_id AND l.warehouse_id = r.warehouse_id
                             AND l.archive_shard IS NOT DISTINCT FROM r.archive_shard) THEN 'no_line'
            WHEN NOT EXISTS (SELECT 1 FROM item_master i WHERE i.factory_id = r.warehouse_id AND i.code = r.item_code
                             AND i.cargo_owner_code = r.cargo_owner_code) THEN 'unknown_item'
        END AS reason
    FROM asn_receipts r
) WHERE reason IS NOT NULL
