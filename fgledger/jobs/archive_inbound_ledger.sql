-- The archive tier of the ledger, 32 columns.
SELECT * EXCLUDE (tier) FROM {{_ledger_tiers}} WHERE tier = 'archive'
