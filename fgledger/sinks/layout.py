"""Bucketed layouts of large tables by their join keys.

A table written bucketed and sorted by a join key is read back with its
partitioning known to Spark, so a join or aggregation on that key between
tables bucketed alike needs no shuffle, and each bucket is already sorted
for a sort-merge join. This replaces the lookup indexes of the source
database: dispatch lines by (warehouse, dispatch order), item properties by
(item, property name), work orders by (type, planned start, batch).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fgledger.sources.tables import LedgerInputs

CLUSTER_KEYS = {
    "dispatch_lines": ("warehouse_id", "dispatch_order_id"),
    "item_props": ("item_id", "ext_prop_name"),
    "batch_workorders": ("workorder_type", "plan_begin_date", "material_batch"),
}


#: What receipt lines and receipts are stored by, so that a ledger build joins them as they lie.
LINE_KEYS = {"asn_lines": ("id",), "asn_receipts": ("asn_detail_id",)}


def add_by_line(spark: SparkSession, inputs: LedgerInputs, names: dict[str, str], path: str, buckets: int = 64) -> LedgerInputs:
    """Add receipt lines and receipts to tables stored by receipt line; return ``inputs`` with these tables.

    ``names`` gives the catalog names of both tables; they are created under
    ``path`` at first. Later rows are added without reading earlier ones, and
    lie in the same buckets as the line they belong to, whichever came first.
    The join of the stored tables needs no exchange in a session with
    ``spark.sql.requireAllClusterKeysForCoPartition`` off, as lines are also
    matched by warehouse and archive.
    """
    for table, keys in LINE_KEYS.items():
        rows = inputs.table(table).repartition(buckets, *keys)
        writer = rows.write.mode("append").format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
        writer.option("path", f"{path.rstrip('/')}/{table}").saveAsTable(names[table])
    return inputs.with_tables(**{table: spark.table(names[table]) for table in LINE_KEYS})


def write_clustered(spark: SparkSession, df: DataFrame, path: str, keys, buckets: int,
                    table: str | None = None) -> DataFrame:
    """Write ``df`` at ``path`` bucketed and sorted by ``keys``; return the table read back.

    The table is registered in the session catalog (as ``table``, or a
    fresh name) so that readers see its bucketing.
    """
    name = table or f"clustered_{uuid.uuid4().hex[:12]}"
    # Rows of a bucket come together first, else every task writes a file for every bucket.
    (df.repartition(buckets, *keys).write.mode("errorifexists").format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", path).saveAsTable(name))
    return spark.table(name)
