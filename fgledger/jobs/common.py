"""Shared parts of the jobs: their run configuration and reference SQL loader."""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

from pyspark.sql import SparkSession

from fgledger.config import LedgerConfig
from fgledger.sources.tables import LedgerInputs, load_inputs

# Run time stamped by the registered ledger jobs, so reruns give equal rows.
RUN_TS = dt.datetime(2026, 9, 30, 0, 0, 0)

_SQL_DIR = Path(__file__).parent
# ``{{name}}`` or ``{{name cutoff=2025-07-01 run_ts=...}}`` includes another query.
_INCLUDE = re.compile(r"\{\{\s*([a-z_]+)((?:\s+[a-z_]+=[^\s}]+)*)\s*\}\}")


def job_config(**changes) -> LedgerConfig:
    return LedgerConfig(run_ts=RUN_TS, **changes)


def inputs_of(spark: SparkSession, root: str) -> LedgerInputs:
    return load_inputs(spark, root)


def reference_sql(name: str, cutoff: dt.date | str | None = None, run_ts: dt.datetime | str | None = None) -> str:
    """Reference SQL (DuckDB dialect) stating what job ``name`` returns.

    The SQL reads the input tables as views named like the tables. A file
    may include another one as ``{{other}}`` (optionally with ``cutoff=`` or
    ``run_ts=`` settings), which is replaced by that query in parentheses.
    ``${cutoff}`` and ``${run_ts}`` stand for the ledger cutoff day and run
    time, by default those of the registered jobs.
    """
    cutoff = str(cutoff or job_config().cutoff.isoformat())
    run_ts = str(run_ts or RUN_TS.isoformat(sep=" "))
    text = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")

    def include(m: re.Match) -> str:
        params = dict(kv.split("=", 1) for kv in m.group(2).split())
        params = {k: v.replace("_", " ") if k == "run_ts" else v for k, v in params.items()}
        sub = reference_sql(m.group(1), params.get("cutoff", cutoff), params.get("run_ts", run_ts))
        return "(" + sub.strip().rstrip(";") + ")"

    text = _INCLUDE.sub(include, text)
    return text.replace("${cutoff}", cutoff).replace("${run_ts}", run_ts)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
