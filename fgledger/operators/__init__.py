"""DataFrame operators the ledger plans are composed of."""
