"""Writers of the ledger table, the run log and derived layouts."""
