-- Grains with a negative net quantity.
SELECT * FROM {{ledger_grain_sums}} WHERE quantity < 0
