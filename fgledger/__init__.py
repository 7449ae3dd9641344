"""fgledger: the finished-goods inbound ledger of a factory's warehouse and production exports, on Spark.

Start with :mod:`fgledger.plans.refresh` (refresh the ledger table),
:mod:`fgledger.plans.ledger` (build the ledger as a DataFrame) and
:mod:`fgledger.jobs` (ready-to-run jobs over a folder of exported tables).
"""
