-- A refresh of a new ledger table from 2026-03-01.
SELECT * FROM {{live_inbound_ledger cutoff=2026-03-01}}
UNION ALL
SELECT * FROM {{archive_inbound_ledger cutoff=2026-03-01}}
