"""Closing a year on small made-up tables."""

import datetime as dt
from collections import Counter

import pytest

from fgledger.plans.archiving import archive_year, finish_interrupted_archiving
from fgledger.schemas import INPUT_SCHEMAS
from fgledger.sinks.files import child_dirs
from fgledger.sources.shards import scan_archive_tables
from handcase import q

OLD, LATE, NEW = dt.datetime(2025, 6, 1), dt.datetime(2025, 12, 31, 23, 59), dt.datetime(2026, 1, 1)


def line(i, asn, wh, created):
    return (i, asn, wh, "WGRK", "B1", "O1", None, created)


def receipt(i, of, wh):
    return (i, of, wh, "P1", "O1", q(5), None, None, NEW, NEW, None)


def dispatch(i, order, wh, created, lots):
    return (i, order, wh, "WGTH", None, "B1", "P1", "O1", q(1), None, None, created, [(k, lot, q(1), NEW) for k, lot in enumerate(lots)] if lots is not None else None)


def lot(code, wh, area="A"):
    return (code, wh, area, "O1", None, OLD)


TABLES = {
    "asn_lines": [line(1, 10, "W1", OLD), line(2, 10, "W1", LATE),  # moves whole
                  line(3, 11, "W1", LATE), line(4, 11, "W1", NEW),  # a line of the next year keeps it
                  line(5, 10, "W2", OLD), line(6, 12, "W1", dt.datetime(2024, 5, 5))],
    "asn_receipts": [receipt(21, 1, "W1"), receipt(21, 1, "W1"), receipt(22, 3, "W1"), receipt(23, 5, "W2"), receipt(24, 1, "W2"), receipt(25, 77, "W1")],
    "dispatch_lines": [dispatch(31, 40, "W1", OLD, ["L1", "L2", "L1", None, "L9"]), dispatch(31, 40, "W1", OLD, ["L1"]),
                       dispatch(32, 41, "W1", NEW, ["L3"]), dispatch(33, 42, "W2", LATE, None)],
    "stock_lots": [lot("L1", "W1"), lot("L1", "W1", "B"), lot("L2", "W1"), lot("L3", "W1"), lot("L1", "W2")],
}
MOVED = Counter([("asn_lines2025_W1", "1"), ("asn_lines2025_W1", "2"), ("asn_lines2025_W2", "5"),
                 ("asn_receipts2025_W1", "21"), ("asn_receipts2025_W1", "21"), ("asn_receipts2025_W2", "23"),
                 ("dispatch_lines2025_W1", "31"), ("dispatch_lines2025_W1", "31"), ("dispatch_lines2025_W2", "33"),
                 ("stock_lots2025_W1", "L1"), ("stock_lots2025_W1", "L1")])


@pytest.fixture()
def store(spark, work_dir):
    for table, rows in TABLES.items():
        spark.createDataFrame(rows, INPUT_SCHEMAS[table]).write.parquet(f"{work_dir}/{table}")
    archived = spark.createDataFrame([lot("L2", "W1", "earlier")], INPUT_SCHEMAS["stock_lots"])
    archived.drop("archive_shard").write.parquet(f"{work_dir}/stock_lots2025_W1")
    return work_dir


def contents(spark, store):
    """Keys of all rows by table and tier."""
    out = Counter()
    for table, key in (("asn_lines", "id"), ("asn_receipts", "id"), ("dispatch_lines", "id"), ("stock_lots", "lot_code")):
        live = spark.read.schema(INPUT_SCHEMAS[table]).parquet(f"{store}/{table}")
        known = [d.split("2025_")[1] for d in child_dirs(spark, store) if d.startswith(f"{table}2025_")]
        for df in (live, scan_archive_tables(spark, store, table, known, 2025)):
            out.update((table, r.archive_shard, r.warehouse_id, str(r[key])) for r in df.collect())
    return out


def expected():
    out = Counter({("stock_lots", "W1", "W1", "L2"): 1})
    for table, rows in TABLES.items():
        for r in rows:
            wh, key = (r[1], r[0]) if table == "stock_lots" else (r[2], str(r[0]))
            moved = (f"{table}2025_{wh}", key) in MOVED
            if moved and table == "stock_lots":
                out[table, None, wh, key] += 1  # copied
            out[table, wh if moved else None, wh, key] += 1
    # A receipt of another warehouse's line stays, though it names a moved one.
    return out


def test_documents_move_whole_and_only_once(spark, store):
    assert Counter(map(tuple, archive_year(spark, store, 2025).collect())) == MOVED
    assert contents(spark, store) == expected()
    assert archive_year(spark, store, 2025).count() == 0
    assert contents(spark, store) == expected()


@pytest.mark.parametrize("stop", ["staged", "archived:asn_lines", "archived:stock_lots", "removed:asn_lines", "removed:asn_receipts"])
def test_a_stopped_run_loses_and_repeats_nothing(spark, store, stop):
    class Stopped(Exception):
        pass

    def stop_there(step):
        if step == stop:
            raise Stopped

    with pytest.raises(Stopped):
        archive_year(spark, store, 2025, stop_there)
    assert archive_year(spark, store, 2025).count() == 0  # the stopped run is finished first
    assert contents(spark, store) == expected()
    assert finish_interrupted_archiving(spark, store) == []
