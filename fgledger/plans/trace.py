"""From ledger totals back to the receipts and picks behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fgledger.config import LedgerConfig
from fgledger.plans.ledger import MEASURES, TIER_GRAIN
from fgledger.plans.movements import signed_movements
from fgledger.sources.tables import LedgerInputs


def document_trace(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """What each receipt and pick adds to each ledger row; the sums per ledger row are the ledger's.

    A document that repeated rows or keys multiply counts several times
    (``times_counted``), or stands under several ledger rows.
    """
    m = signed_movements(inputs, cfg, extra=("line_id", "document_id")).withColumnRenamed("direction", "source")
    return m.groupBy("source", "line_id", "document_id", *TIER_GRAIN).agg(
        F.count("*").alias("times_counted"), *(F.sum(src).alias(out) for out, src in MEASURES.items()))


def overcount_by_batch(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """Batches in which a document counts more than once, and the quantity with and without the repeats.

    A document is a receipt, or a pick by its line and place there. Whatever
    multiplies it, its movements have the same quantity. The documents are
    summed first, so a large batch isn't gathered in one task.
    """
    m = signed_movements(inputs, cfg, extra=("line_id", "document_id", "place"))
    receipt, batch = F.col("direction") == "receipt", ["tier", "company_id", "material_batch"]
    quantity = F.coalesce("quantity", F.lit(0).cast("decimal(18,4)"))
    documents = m.groupBy(*batch, "direction", F.when(receipt, F.col("document_id")).otherwise(F.col("line_id")).alias("_document"), "place").agg(
        F.count("*").alias("_n"), F.sum(quantity).alias("_all"), F.max(quantity).alias("_once"))
    found = documents.groupBy(*batch).agg(
        F.max("_n").alias("_most"), F.sum("_n").alias("movements"), F.count("*").alias("documents"),
        F.sum("_all").cast("decimal(28,4)").alias("ledger_quantity"), F.sum("_once").cast("decimal(28,4)").alias("document_quantity"))
    return found.where("_most > 1").drop("_most").withColumn(
        "overcount", (F.col("ledger_quantity") - F.col("document_quantity")).cast("decimal(29,4)"))
