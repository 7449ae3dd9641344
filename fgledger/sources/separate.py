"""The document tables as the source systems keep them: headers, lines, picks, work orders and production lines apart.

The ledger reads lines that carry their header's fields. Here they are put
together from the separate tables, for live and archive rows alike: a header
belongs to lines of its own warehouse and archive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fgledger.config import LedgerConfig
from fgledger.operators.filters import filter_codes
from fgledger.operators.joins import join_header_lines
from fgledger.schemas import INPUT_SCHEMAS


@dataclass(frozen=True)
class SeparateTables:
    """The separate tables. Document tables have ``warehouse_id`` and ``archive_shard``, NULL for live rows.

    * ``receipt_headers``: id, type_id; ``receipt_lines``: id, header_id, incoming_batch, cargo_owner_code, create_time
    * ``return_headers``: id, receipt_large_category_code, res_emp_code; ``return_lines``: id, header_id, erp_lot,
      item_code, cargo_owner_code, qty, lot_att02, create_time; ``picks``: line_id, pick_id, lot_code, qty, pick_time
    * ``batches``: material_batch, source_code, workorder_type, plan_begin_date; ``work_orders``: number, validflag,
      product_line; ``production_lines``: id, region_name
    """

    receipt_headers: DataFrame
    receipt_lines: DataFrame
    return_headers: DataFrame
    return_lines: DataFrame
    picks: DataFrame
    batches: DataFrame
    work_orders: DataFrame
    production_lines: DataFrame


_DOCUMENT = [("warehouse_id", "warehouse_id"), ("archive_shard", "archive_shard")]


def asn_lines(tables: SeparateTables, cfg: LedgerConfig) -> DataFrame:
    """Receipt lines with the type of their header; lines without a counted header are left out."""
    headers = filter_codes(tables.receipt_headers, {"type_id": cfg.receipt_types})
    lines = join_header_lines(headers, tables.receipt_lines, [("header_id", "id"), *_DOCUMENT])
    return lines.withColumnsRenamed({"header_id": "asn_id", "h_type_id": "type_id"}).select(*INPUT_SCHEMAS["asn_lines"].names)


def dispatch_lines(tables: SeparateTables, cfg: LedgerConfig) -> DataFrame:
    """Return lines with their header's fields, one row for each pick; lines without a counted header or a pick are left out.

    The ledger counts picks, so a line need not be gathered again from its picks.
    """
    headers = filter_codes(tables.return_headers, {"receipt_large_category_code": cfg.return_categories})
    lines = join_header_lines(headers, tables.return_lines, [("header_id", "id"), *_DOCUMENT])
    lines = lines.withColumnsRenamed({"header_id": "dispatch_order_id", "h_res_emp_code": "res_emp_code",
                                      "h_receipt_large_category_code": "receipt_large_category_code"})
    lines = lines.select(*(c for c in INPUT_SCHEMAS["dispatch_lines"].names if c != "picks"))
    picked = join_header_lines(lines, tables.picks, [("line_id", "id"), *_DOCUMENT])
    return picked.select(*(F.col(f"h_{c}").alias(c) for c in lines.columns),
                         F.array(F.struct("pick_id", "lot_code", picked["qty"].alias("qty"), "pick_time")).alias("picks"))


def batch_workorders(tables: SeparateTables) -> DataFrame:
    """The batch bridge with its work orders and their production lines, NULL where one is missing."""
    orders = tables.work_orders.join(tables.production_lines.withColumnRenamed("id", "product_line"), "product_line", "left")
    return (tables.batches.join(orders.withColumnRenamed("number", "source_code"), "source_code", "left")
            .select(*INPUT_SCHEMAS["batch_workorders"].names))
