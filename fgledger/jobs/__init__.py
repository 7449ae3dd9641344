"""Ready-to-run jobs: each takes a session and the folder of exported tables.

Every job reads the exported tables of ``root`` (``<root>/<table>.parquet``)
and returns a DataFrame; jobs that write tables write them under a fresh
folder of the session's shared scratch root and return the table read back.
Ledger jobs stamp the fixed run time :data:`fgledger.jobs.common.RUN_TS`, so
their output is reproducible; pass your own :class:`LedgerConfig` to the plan
functions for production runs.
"""
