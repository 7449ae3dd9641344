"""Closed ledger months: reported figures stay, and later changes are booked in an open month.

Closing stores the ledger's rows of the months before a day. From then on the
ledger consists of these closed entries and of open ones, which hold what
differs between the closed entries and the ledger as it is now. Both together
always add up to the ledger. Closing again adds entries and changes none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fgledger.functions import timestamp_ntz_lit
from fgledger.plans.ledger import TIER_GRAIN
from fgledger.sinks import files
from fgledger.sources.tables import LedgerInputs

#: Measures of an entry and their types.
AMOUNTS = {"quantity": "decimal(38,4)", "hourly_output": "decimal(38,8)", "c_lot_quantity": "decimal(38,4)"}


def exported_by(inputs: LedgerInputs, when: dt.datetime) -> LedgerInputs:
    """The inputs with only the receipts and return lines exported up to ``when``."""
    t = timestamp_ntz_lit(when)
    return inputs.with_tables(asn_receipts=inputs.asn_receipts.where(F.col("update_time") <= t),
                              dispatch_lines=inputs.dispatch_lines.where(F.col("create_time") <= t))


def _unclosed(ledger: DataFrame, closed: str, open_from: dt.date | None) -> DataFrame:
    """What the ledger has beyond the closed entries, dated ``open_from``'s month or later.

    A measure is NULL where neither side has a value. Closed rows that have
    left the ledger since are taken back in ``open_from``'s month.
    """
    amounts = [F.col(c).cast(t).alias(c) for c, t in AMOUNTS.items()]
    now = ledger.select(*TIER_GRAIN, F.trunc("date", "month").alias("month"), *amounts, F.lit(False).alias("closed"))
    if open_from is not None:
        before = ledger.sparkSession.read.parquet(closed)
        taken = [(-F.col(c)).cast(t).alias(c) for c, t in AMOUNTS.items()]
        now = now.unionByName(before.select(*TIER_GRAIN, F.lit(None).cast("date").alias("month"), *taken, F.lit(True).alias("closed")))
    first = F.lit(open_from).cast("date")
    rest = now.groupBy(*TIER_GRAIN).agg(F.greatest(F.max("month"), first).alias("month"), F.max("closed").alias("closed"),
                                        *(F.sum(c).cast(t).alias(c) for c, t in AMOUNTS.items()))
    changed = F.lit(False)
    for c in AMOUNTS:
        changed = changed | (F.coalesce(c, F.lit(0)) != 0)
    return rest.where(~F.col("closed") | changed).select(*TIER_GRAIN, "month", *AMOUNTS)


def close_months(ledger: DataFrame, closed: str, until: dt.date, closed_until: dt.date | None = None) -> None:
    """Close the months before ``until``, the first day of a month, in the table ``closed``.

    ``ledger`` has the ledger's rows as they are to be reported, with ``tier``.
    ``closed_until`` is the ``until`` of the last closing; without it there must be no table yet.
    """
    if until.day != 1 or (closed_until and closed_until >= until):
        raise ValueError("months are closed up to the first day of a later month")
    if (closed_until is not None) != files.exists(ledger.sparkSession, closed):
        raise ValueError(f"{closed}: name the day up to which its months are closed, and only if it exists")
    rows = _unclosed(ledger, closed, closed_until).where(F.col("month") < F.lit(until))
    rows.write.mode("append" if closed_until else "errorifexists").parquet(closed)


def ledger_entries(ledger: DataFrame, closed: str, closed_until: dt.date) -> DataFrame:
    """The closed entries as stored, and open ones for what the ledger has beyond them."""
    amounts = [F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c) for c, t in AMOUNTS.items()]
    stored = ledger.sparkSession.read.parquet(closed).select(*TIER_GRAIN, F.lit("closed").alias("entry"), "month", *AMOUNTS)
    return stored.unionByName(_unclosed(ledger, closed, closed_until).select(*TIER_GRAIN, F.lit("open").alias("entry"), "month", *amounts))
