-- Net measures per tier and grain, as the streaming ledger keeps them.
SELECT * FROM {{ledger_grain_sums}}
