"""Command line for scheduled ledger refreshes.

    python -m fgledger.cli refresh --exports ROOT --ledger PATH --log PATH [--cutoff 2026-01-01]
    python -m fgledger.cli incremental --exports ROOT --ledger PATH --log PATH --since 2026-04-01T00:00

``--layout partitioned`` reads an export with one folder per table and
archive shard (see :func:`fgledger.plans.refresh.load_partitioned_inputs`);
``--skip-missing-shards`` skips online warehouses without an archive
instead of failing. The run time is the start of the command unless
``--run-ts`` is given.
"""

from __future__ import annotations

import argparse
import datetime as dt

from fgledger.config import LedgerConfig
from fgledger.plans.refresh import incremental_refresh, load_partitioned_inputs, refresh_ledger
from fgledger.session import build_session
from fgledger.sources.tables import load_inputs


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="fgledger")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("refresh", "incremental"):
        c = sub.add_parser(name)
        c.add_argument("--exports", required=True, help="folder of the exported tables")
        c.add_argument("--ledger", required=True, help="ledger table folder")
        c.add_argument("--log", required=True, help="run log table folder")
        c.add_argument("--cutoff", type=dt.date.fromisoformat, default=LedgerConfig().cutoff)
        c.add_argument("--run-ts", type=dt.datetime.fromisoformat, default=None)
        c.add_argument("--layout", choices=("combined", "partitioned"), default="combined")
        c.add_argument("--skip-missing-shards", action="store_true")
        if name == "incremental":
            c.add_argument("--since", type=dt.datetime.fromisoformat, required=True,
                           help="export time up to which the ledger was last refreshed")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"fgledger-{args.command}")
    cfg = LedgerConfig(cutoff=args.cutoff).with_run_ts(args.run_ts)

    def inputs():
        if args.layout == "partitioned":
            return load_partitioned_inputs(spark, args.exports,
                                           "skip" if args.skip_missing_shards else "fail")
        return load_inputs(spark, args.exports)

    if args.command == "refresh":
        refresh_ledger(spark, inputs, args.ledger, args.log, cfg)
    else:
        incremental_refresh(spark, inputs, args.ledger, args.log, cfg, args.since)


if __name__ == "__main__":
    main()
