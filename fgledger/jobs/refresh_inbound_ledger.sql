-- A refresh of a new ledger table holds exactly the live and archive ledger rows.
SELECT * FROM {{live_inbound_ledger}}
UNION ALL
SELECT * FROM {{archive_inbound_ledger}}
