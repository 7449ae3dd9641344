"""Structured Streaming forms of the ledger: movements and grain totals as documents arrive."""
