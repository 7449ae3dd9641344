"""Scalar expressions used by the ledger plans.

All are compositions of built-in functions, so they stay inside whole-stage
code generation; none calls Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()
# Optional minus sign followed by ASCII digits: the accepted form of a typed shift id.
_INTEGER_TEXT = r"^-?[0-9]+\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signed_quantity(qty: ColumnOrName, outbound: bool) -> Column:
    """Quantity with the sign of its direction: returns are negative.

    Unary minus keeps the decimal type, where multiplying by -1 would widen it.
    """
    q = _col(qty)
    return -q if outbound else q


def weighted_quantity(qty: ColumnOrName, coefficient: ColumnOrName) -> Column:
    """Quantity times the cost coefficient; NULL when there is no coefficient."""
    return _col(qty) * _col(coefficient)


def qualified_quantity(qty: ColumnOrName, flag: ColumnOrName, qualified: str = "0") -> Column:
    """Quantity when the storage area's flag marks qualified goods, else 0.

    A missing area (NULL flag) counts as not qualified.
    """
    return F.when(_col(flag) == F.lit(qualified), _col(qty)).otherwise(F.lit(0))


def timestamp_ntz_lit(value: dt.datetime | dt.date) -> Column:
    """A timestamp-without-zone literal (a date means its midnight).

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def ledger_day(ts: ColumnOrName) -> Column:
    """Calendar day of a timestamp without zone."""
    return F.to_date(_col(ts))


def ledger_month(day: ColumnOrName) -> Column:
    """Partition value of a ledger row: ``yyyy-MM`` of its date, NULL for no date."""
    return F.date_format(_col(day), "yyyy-MM")


def is_integer_text(text: ColumnOrName) -> Column:
    """True when the text, without leading and trailing spaces, is an integer.

    Accepts an optional minus sign followed by ASCII digits; NULL stays NULL.
    """
    return F.trim(_col(text)).rlike(_INTEGER_TEXT)


def parse_shift_id(text: ColumnOrName) -> Column:
    """The shift id typed as text, read as a bigint; NULL when it is not one.

    Leading and trailing spaces are ignored. Letters, mixed text like '12a', a
    plus sign, empty text and values outside the bigint range give NULL and
    never raise.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("bigint"))


def normalize_code(code: ColumnOrName) -> Column:
    """Code with surrounding white space removed and ASCII letters upper-cased.

    Other characters, including non-ASCII letters, are kept as they are.
    """
    stripped = F.regexp_replace(_col(code), r"^\s+|\s+$", "")
    return F.translate(stripped, _LOWER, _UPPER)


def in_codes(c: ColumnOrName, codes) -> Column:
    """Exact membership in a list of codes; NULL never matches."""
    return _col(c).isin(list(codes)) & _col(c).isNotNull()


def tier_of(archive_shard: ColumnOrName) -> Column:
    """'live' for a live row, 'archive' for a row read from an archive shard."""
    return F.when(_col(archive_shard).isNull(), F.lit("live")).otherwise(F.lit("archive"))
