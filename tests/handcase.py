"""A small hand-worked ledger case, built row by row.

Cutoff 2026-01-01. Warehouses W1 and W2 are online, W9 is not. Every owner
is O1. Shifts 1 and 2 both belong to team 7. Area GOOD holds qualified
goods, NG does not. Items P1 (cost class with coefficient 0.5) and P2 (no
properties) are finished goods, P3 is not. Batch B1 is finished output
planned 2026-01-05 08:00 with a valid work order on Line-1; B2 is trial
output planned 2026-01-01 with an invalid work order; B3 is planned before
the cutoff and B4 is rework. Besides the movements that count, every
reason to drop a movement occurs once. All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from fgledger.schemas import INPUT_SCHEMAS
from fgledger.sources.tables import LedgerInputs

T0 = dt.datetime(2026, 1, 10, 9, 0)
COST = "费用系数"
PROCESS = "工艺分类"


def q(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.0001"))


class Case:
    """Mutable row lists of the twelve tables; ``inputs`` turns them into DataFrames."""

    def __init__(self) -> None:
        self.lines, self.receipts, self.dispatch, self.lots = [], [], [], []
        self.registry = [("W1",), ("W2",)]
        self.batches = [
            ("B1", "WO1", "out_product", dt.datetime(2026, 1, 5, 8), "1", 1, "Line-1"),
            ("B2", "WO2", "trial_product", dt.datetime(2026, 1, 1), "0", 2, "Line-2"),
            ("B3", "WO3", "out_product", dt.datetime(2025, 12, 31), "1", 1, "Line-1"),
            ("B4", "WO4", "rework", dt.datetime(2026, 1, 6), "1", 1, "Line-1"),
        ]
        self.orgs = [(1, "O1", "Org one", "C1", "Company one"), (2, "O2", "Org two", "C2", "Company two")]
        self.items, self.props = [], []
        for w, base in (("W1", 0), ("W2", 1), ("W9", 2)):
            self.items += [(100 + base, w, 1, "P1", "FG", "O1", "Part one"),
                           (200 + base, w, 1, "P2", "FG", "O1", "Part two"),
                           (300 + base, w, 1, "P3", "SFG", "O1", "Part three")]
            self.props += [(100 + base, COST, "K05"), (100 + base, PROCESS, "Assembly")]
        self.props.append((999, COST, "K05"))
        self.coefficients = [("K05", q(0.5))]
        self.shifts = [(1, 7, "T7", "Team seven", "day", dt.date(2026, 1, 5)),
                       (2, 7, "T7", "Team seven", "night", dt.date(2026, 1, 5))]
        self.areas = [(w, w, code, "O1", flag) for w in ("W1", "W2") for code, flag in (("GOOD", "0"), ("NG", "1"))]
        self._next = 1

    def _id(self) -> int:
        self._next += 1
        return self._next

    def receipt(self, batch, item, qty, area, shift, *, wh="W1", type_id="WGRK", shard=None,
                receipt_shard="same", line_owner="O1", item_owner="O1", line=True, receipt=True,
                line_wh=None, exported=T0):
        lid = self._id()
        line_wh = line_wh or wh
        if line:
            self.lines.append((lid, lid + 100000, line_wh, type_id, batch, line_owner, shard, T0))
        if receipt:
            rs = shard if receipt_shard == "same" else receipt_shard
            self.receipts.append((lid + 500000, lid, wh, item, item_owner, q(qty), area, shift, T0, exported, rs))
        return lid

    def ret(self, batch, item, picks, shift, *, wh="W1", category="WGTH", shard=None, owner="O1",
            lot_owner="O1", line_area=None, lot_record=True, created=T0):
        did = self._id()
        plist = []
        for qty, area in picks:
            pid = self._id()
            lot = f"L{pid}"
            plist.append((pid, lot, q(qty), T0))
            if lot_record:
                self.lots.append((lot, wh, area, lot_owner, shard, T0))
        total = sum(p for p, _ in picks) if picks else None
        self.dispatch.append((did, did + 100000, wh, category, shift, batch, item, owner, q(total),
                              line_area, shard, created, plist if plist else None))
        return did

    def inputs(self, spark: SparkSession) -> LedgerInputs:
        def df(name, rows):
            return spark.createDataFrame(rows, INPUT_SCHEMAS[name])
        return LedgerInputs(
            asn_lines=df("asn_lines", self.lines), asn_receipts=df("asn_receipts", self.receipts),
            dispatch_lines=df("dispatch_lines", self.dispatch), stock_lots=df("stock_lots", self.lots),
            batch_workorders=df("batch_workorders", self.batches), site_registry=df("site_registry", self.registry),
            inventory_orgs=df("inventory_orgs", self.orgs), item_master=df("item_master", self.items),
            item_props=df("item_props", self.props), cost_coefficients=df("cost_coefficients", self.coefficients),
            shift_teams=df("shift_teams", self.shifts), storage_areas=df("storage_areas", self.areas),
        )


def standard_case() -> Case:
    """The hand-worked case: the counted movements and one of each dropped kind."""
    c = Case()
    c.receipt("B1", "P1", 100, "GOOD", "1")
    c.receipt("B1", "P1", 20, "NG", "1", type_id="CJ_RK_OTHER")
    c.receipt("B1", "P1", 5, None, "1")
    c.receipt("B1", "P1", 40, "GOOD", "2")
    c.receipt("B2", "P2", 8, "GOOD", "99")
    c.receipt("B1", "P1", 7, "GOOD", " 1 ", shard="W1")
    c.ret("B1", "P1", [(10, "GOOD"), (4, "NG")], "1")
    c.ret("B1", "P1", [(3, "GOOD")], None)
    c.ret("B2", "P2", [(8, "GOOD")], "98")
    # Each of these is dropped for one reason.
    c.receipt("B3", "P1", 1000, "GOOD", "1")                       # planned before the cutoff
    c.receipt("B4", "P1", 1000, "GOOD", "1")                       # rework batch
    c.receipt("B1", "P3", 1000, "GOOD", "1")                       # not a finished good
    c.receipt("B1", "P1", 1000, "GOOD", "1", wh="W9")              # offline warehouse
    c.receipt("B1", "P1", 1000, "GOOD", "1", type_id="CGRK")       # uncounted receipt type
    c.receipt("B1", "P1", 1000, "GOOD", "1", type_id=None)         # no receipt type
    c.ret("B1", "P1", [(1000, "GOOD")], "1", category="XSCK")      # uncounted dispatch category
    c.receipt("B1", "P1", 1000, "GOOD", "1", receipt=False)        # line without receipt
    c.receipt("B1", "P1", 1000, "GOOD", "1", line_owner="O9")      # unknown owner
    c.receipt("B1", "P9", 1000, "GOOD", "1")                       # unknown item
    c.receipt("B1", "p1 ", 1000, "GOOD", "1")                      # item code differing in case and spaces
    c.ret("B1", "P1", [], "1")                                     # line without picks
    c.ret("B1", "P1", [(1000, "GOOD")], "1", lot_record=False)     # pick without lot record
    c.receipt("B1", "P1", 1000, "GOOD", "1", receipt_shard="W1")   # live line, receipt only in the archive
    c.receipt("B1", "P1", 1000, "GOOD", "1", wh="W2", shard="W1")  # W2 documents stored in W1's archive
    c.receipt(None, "P1", 1000, "GOOD", "1")                       # no batch
    return c


# tier, material_id, batch, line, team_id, date, quantity, hourly_output, c_lot_quantity
EXPECTED = {
    ("live", 100, "B1", "Line-1", 1, dt.date(2026, 1, 5), q(111), Decimal("55.5"), q(90)),
    ("live", 100, "B1", "Line-1", 2, dt.date(2026, 1, 5), q(40), Decimal("20"), q(40)),
    ("live", 100, "B1", "Line-1", None, dt.date(2026, 1, 5), q(-3), Decimal("-1.5"), q(-3)),
    ("live", 200, "B2", None, None, dt.date(2026, 1, 1), q(0), None, q(0)),
    ("archive", 100, "B1", "Line-1", 1, dt.date(2026, 1, 5), q(7), Decimal("3.5"), q(7)),
}


def ledger_summary(df) -> set:
    """The hand-checked columns of a ledger with tier, values normalised."""
    out = set()
    for r in df.collect():
        h = None if r["hourly_output"] is None else r["hourly_output"].normalize()
        out.add((r["tier"], r["material_id"], r["material_batch"], r["production_line"], r["team_id"],
                 r["date"], r["quantity"], h if h is None else Decimal(str(h)), r["c_lot_quantity"]))
    return out
