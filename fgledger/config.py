"""Run parameters of the finished-goods inbound ledger.

Every literal the ledger depends on (cutoff, counted document types, audit
values, event name) is a field here, with the values the ledger has always
used as defaults, so a caller can change one without touching the plans.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Ledger dates on or after this day are rebuilt by a refresh.
DEFAULT_CUTOFF = dt.date(2026, 1, 1)

# Property names (item_props.ext_prop_name) of the two classes on a ledger row:
# the cost class, which selects the cost coefficient, and the process class.
COST_CLASS_PROPERTY = "费用系数"
PROCESS_CLASS_PROPERTY = "工艺分类"


@dataclass(frozen=True)
class LedgerConfig:
    """Parameters of one ledger build.

    ``run_ts`` is stamped as ``create_date`` on every row of a run; it is
    taken once per run so that all rows of a run agree.
    """

    cutoff: dt.date = DEFAULT_CUTOFF
    run_ts: dt.datetime | None = None
    # Receipt header types that count as finished-goods inbound.
    receipt_types: tuple[str, ...] = ("WGRK", "CJ_RK_OTHER")
    # Dispatch categories that count as completion returns (negative inbound).
    return_categories: tuple[str, ...] = ("WGTH",)
    # Work-order types whose batches count.
    workorder_types: tuple[str, ...] = ("out_product", "trial_product")
    item_type: str = "FG"
    cost_property: str = COST_CLASS_PROPERTY
    process_property: str = PROCESS_CLASS_PROPERTY
    # is_ng_sub_library value of a qualified-goods storage area.
    qualified_flag: str = "0"
    # validflag value of a valid work order.
    valid_flag: str = "1"
    audit_flag: str = "1"
    audit_user: str = "rbac_user_superuser"
    tenant_id: str = "root"
    event_name: str = "daily_lm_st_product_inbound_event"
    # Broadcast a dimension only when Spark's size estimate is below this.
    broadcast_max_bytes: int = 64 * 1024 * 1024

    def with_run_ts(self, run_ts: dt.datetime | None = None) -> "LedgerConfig":
        """Return a copy whose run time is fixed (now, if not given)."""
        if run_ts is None:
            run_ts = dt.datetime.now().replace(microsecond=0)
        return replace(self, run_ts=run_ts)

    def cutoff_ts(self) -> dt.datetime:
        """The cutoff as a midnight timestamp, for comparing planned starts."""
        return dt.datetime.combine(self.cutoff, dt.time())
