"""Row filters: code lists, date bounds, the online registry and shard ownership."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fgledger.functions import in_codes, timestamp_ntz_lit
from fgledger.operators.joins import bounded_broadcast
from fgledger.sources.shards import online_sites


def filter_codes(df: DataFrame, allowed: dict[str, tuple[str, ...] | list[str] | str]) -> DataFrame:
    """Keep rows whose columns hold one of the allowed codes, compared exactly.

    ``allowed`` maps a column to one code or a list of codes; all tests must
    pass, and a NULL value fails.
    """
    cond: Column | None = None
    for column, codes in allowed.items():
        codes = (codes,) if isinstance(codes, str) else tuple(codes)
        test = in_codes(column, codes)
        cond = test if cond is None else cond & test
    return df if cond is None else df.where(cond)


def filter_since(df: DataFrame, column: str, cutoff: dt.date | dt.datetime) -> DataFrame:
    """Keep rows dated on or after the cutoff (a date means its midnight); NULL fails.

    The bound is a literal, so it reaches the Parquet scan as a pushed filter.
    """
    return df.where(F.col(column) >= timestamp_ntz_lit(cutoff))


def registry_sites(registry: DataFrame) -> DataFrame:
    """The registry's non-NULL ids as ``_online_site``, marked for broadcast when small."""
    return bounded_broadcast(online_sites(registry, distinct=False).withColumnRenamed("warehouse_id", "_online_site"))


def semi_join_registry(df: DataFrame, registry: DataFrame, key: str = "warehouse_id",
                       sites: DataFrame | None = None) -> DataFrame:
    """Keep rows of online warehouses; a warehouse listed twice does not repeat rows.

    The registry lists one row per warehouse, so it is broadcast when its
    size estimate is small; NULL registry rows match nothing. ``sites`` may
    pass :func:`registry_sites` built once for several joins.
    """
    sites = registry_sites(registry) if sites is None else sites
    return df.join(sites, df[key] == sites["_online_site"], "left_semi")


def own_shard(df: DataFrame) -> DataFrame:
    """Keep live rows and archive rows stored in their own warehouse's archive."""
    return df.where(F.col("archive_shard").isNull()
                    | (F.col("archive_shard") == F.col("warehouse_id")))


def counted_receipt_lines(lines: DataFrame, receipt_types=("WGRK", "CJ_RK_OTHER")) -> DataFrame:
    """Receipt lines whose header type counts as finished-goods inbound."""
    return filter_codes(lines, {"type_id": tuple(receipt_types)})


def qualifying_batches(batches: DataFrame, cutoff: dt.date,
                       workorder_types=("out_product", "trial_product")) -> DataFrame:
    """Batch work orders of counted types planned on or after the cutoff."""
    return filter_since(filter_codes(batches, {"workorder_type": tuple(workorder_types)}),
                        "plan_begin_date", cutoff)
