"""Scans of the input tables against their fixed schemas."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fgledger.schemas import INPUT_SCHEMAS

#: Footers read at the same time.
FOOTERS_AT_ONCE = 16


class SchemaMismatchError(ValueError):
    """A table's files don't have the columns that the ledger reads."""


def check_columns(spark: SparkSession, df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df``, after checking that each file it reads has all columns of ``schema`` with their types.

    Spark would read a column that some files lack as NULL there, and fail
    half-way on another type. So the footer of every file is read once; a
    wrong one raises :class:`SchemaMismatchError` before any job runs.
    """
    def wrong(path: str) -> str | None:
        found = {f.name: f.dataType for f in spark.read.parquet(path).schema}
        lacks = [f"{f.name} {f.dataType.simpleString()} (found: {found[f.name].simpleString() if f.name in found else 'nothing'})"
                 for f in schema if found.get(f.name) != f.dataType]
        return f"{path} lacks {', '.join(lacks)}" if lacks else None

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        errors = [e for e in pool.map(wrong, map(unquote, df.inputFiles())) if e]
    if errors:
        raise SchemaMismatchError(f"{len(errors)} files have other columns; {errors[0]}")
    return df


def scan_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table against a fixed schema (see :func:`check_columns`).

    Extra columns in the files are ignored; the result has exactly ``schema``'s
    columns, in its order. A missing path, or one without files, raises before
    anything runs.
    """
    df = check_columns(spark, spark.read.schema(schema).parquet(path), schema)
    if not df.inputFiles():
        raise SchemaMismatchError(f"{path} holds no files")
    return df


class LedgerInputs:
    """The twelve logical inputs of the ledger, as lazily read DataFrames.

    The four document tables hold live rows (``archive_shard`` NULL) and the
    archive rows of every warehouse (``archive_shard`` names the archive).
    A table may be given as a function that reads it. It is called when the
    table is first used, so a job opens and checks only what it needs.
    """

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        if set(tables) != set(INPUT_SCHEMAS):
            raise TypeError(f"tables that are missing or unknown: {sorted(set(tables) ^ set(INPUT_SCHEMAS))}")
        self._tables = tables

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._tables:
            raise AttributeError(name)
        found = self._tables[name]
        if not isinstance(found, DataFrame):
            found = self._tables[name] = found()
        return found

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **tables: DataFrame) -> "LedgerInputs":
        """Return a copy with some tables replaced (for example a stream)."""
        return LedgerInputs(**{**self._tables, **tables})

    @classmethod
    def names(cls) -> tuple[str, ...]:
        return tuple(INPUT_SCHEMAS)


def load_inputs(spark: SparkSession, root: str,
                overrides: dict[str, DataFrame] | None = None) -> LedgerInputs:
    """Read the input tables ``<root>/<name>.parquet`` against their schemas, each when it is first used."""
    def reader(name: str) -> Callable[[], DataFrame]:
        return lambda: scan_table(spark, f"{root.rstrip('/')}/{name}.parquet", INPUT_SCHEMAS[name])

    return LedgerInputs(**{name: reader(name) for name in INPUT_SCHEMAS} | (overrides or {}))
