"""Column expressions of the ledger (built-in Spark functions only)."""

from fgledger.functions.expressions import (
    in_codes,
    is_integer_text,
    ledger_day,
    ledger_month,
    normalize_code,
    parse_shift_id,
    qualified_quantity,
    signed_quantity,
    tier_of,
    timestamp_ntz_lit,
    weighted_quantity,
)

__all__ = [
    "in_codes", "is_integer_text", "ledger_day", "ledger_month", "normalize_code",
    "parse_shift_id", "qualified_quantity", "signed_quantity", "tier_of", "timestamp_ntz_lit",
    "weighted_quantity",
]
