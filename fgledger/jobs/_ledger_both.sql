SELECT * EXCLUDE (tier) FROM {{_ledger_tiers}}
