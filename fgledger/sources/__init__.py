"""Readers of the exported warehouse and production tables."""

from fgledger.sources.tables import LedgerInputs, load_inputs, scan_table
from fgledger.sources.shards import (
    MissingShardError,
    archive_rows,
    export_by_shard,
    online_ids,
    online_sites,
    scan_shards,
    validate_warehouse_ids,
)

__all__ = [
    "LedgerInputs", "load_inputs", "scan_table", "MissingShardError", "archive_rows",
    "export_by_shard", "online_ids", "online_sites", "scan_shards",
    "validate_warehouse_ids",
]
