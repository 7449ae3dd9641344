"""Fixed schemas of the exported input tables, the ledger and the run log."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampNTZType()
QTY = T.DecimalType(18, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PICK = _schema(("pick_id", L), ("lot_code", S), ("qty", QTY), ("pick_time", TS))

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "asn_lines": _schema(
        ("id", L), ("asn_id", L), ("warehouse_id", S), ("type_id", S),
        ("incoming_batch", S), ("cargo_owner_code", S), ("archive_shard", S),
        ("create_time", TS),
    ),
    "asn_receipts": _schema(
        ("id", L), ("asn_detail_id", L), ("warehouse_id", S), ("item_code", S),
        ("cargo_owner_code", S), ("receive_qty", QTY), ("lot_att02", S),
        ("lot_att23", S), ("receive_time", TS), ("update_time", TS),
        ("archive_shard", S),
    ),
    "dispatch_lines": _schema(
        ("id", L), ("dispatch_order_id", L), ("warehouse_id", S),
        ("receipt_large_category_code", S), ("res_emp_code", S), ("erp_lot", S),
        ("item_code", S), ("cargo_owner_code", S), ("qty", QTY), ("lot_att02", S),
        ("archive_shard", S), ("create_time", TS), ("picks", T.ArrayType(PICK, True)),
    ),
    "stock_lots": _schema(
        ("lot_code", S), ("warehouse_id", S), ("lot_att02", S),
        ("cargo_owner_code", S), ("archive_shard", S), ("create_time", TS),
    ),
    "batch_workorders": _schema(
        ("material_batch", S), ("source_code", S), ("workorder_type", S),
        ("plan_begin_date", TS), ("validflag", S), ("product_line", L),
        ("region_name", S),
    ),
    "site_registry": _schema(("enterprise_id", S)),
    "inventory_orgs": _schema(
        ("id", L), ("inv_org_code", S), ("name", S), ("company_code", S),
        ("company_name", S),
    ),
    "item_master": _schema(
        ("id", L), ("factory_id", S), ("org_id", L), ("code", S), ("item_type", S),
        ("cargo_owner_code", S), ("name", S),
    ),
    "item_props": _schema(("item_id", L), ("ext_prop_name", S), ("allow_val_range", S)),
    "cost_coefficients": _schema(("share_type_name", S), ("hourly_output", T.DecimalType(10, 4))),
    "shift_teams": _schema(
        ("id", L), ("team_id", L), ("team_code", S), ("team_name", S),
        ("shift_name", S), ("shift_date", T.DateType()),
    ),
    "storage_areas": _schema(
        ("org_id", S), ("warehouse_id", S), ("code", S), ("inv_org_code", S),
        ("is_ng_sub_library", S),
    ),
}

# Earlier exports of the shift schedule, which only some reports read.
SHIFT_EXPORTS_SCHEMA = _schema(
    ("shift_id", L), ("team_id", L), ("team_code", S), ("team_name", S), ("export_date", T.DateType()),
)

# Document tables that exist once live and once per warehouse archive.
SHARDED_TABLES = ("asn_lines", "asn_receipts", "dispatch_lines", "stock_lots")

# The eight grouping columns of a ledger row; NULLs group together.
GRAIN = (
    "company_id", "material_id", "material_batch", "production_line",
    "team_id", "org_code", "allow_val_range", "allow_val_range1",
)

MOVEMENT_SCHEMA = _schema(
    ("tier", S), ("company_id", S), ("material_id", L), ("material_batch", S),
    ("production_line", S), ("team_id", L), ("org_code", S),
    ("allow_val_range", S), ("allow_val_range1", S), ("quantity", QTY),
    ("hourly_output", T.DecimalType(29, 8)), ("c_lot_qty", QTY),
    ("plan_begin_date", TS), ("workorder_type", S),
)

LEDGER_SCHEMA = _schema(
    ("company_id", S), ("material_code", S), ("material_name", S),
    ("material_id", L), ("material_type", S), ("material_batch", S),
    ("quantity", T.DecimalType(28, 4)), ("date", T.DateType()),
    ("production_line", S), ("team_id", L), ("team_code", S), ("team_name", S),
    ("org_code", S), ("org_name", S), ("company_code", S), ("company_name", S),
    ("allow_val_range", S), ("allow_val_range1", S), ("validflag", S),
    ("valid_user", S), ("valid_date", TS), ("using_user", S), ("using_date", TS),
    ("tenant_id", S), ("create_user", S), ("create_date", TS), ("update_user", S),
    ("update_date", TS), ("hourly_output", T.DecimalType(38, 8)),
    ("c_lot_quantity", T.DecimalType(28, 4)), ("plan_begin_date", TS),
    ("workorder_type", S),
)
LEDGER_COLUMNS = tuple(f.name for f in LEDGER_SCHEMA.fields)

AUDIT_COLUMNS = (
    "validflag", "valid_user", "valid_date", "using_user", "using_date",
    "tenant_id", "create_user", "create_date", "update_user", "update_date",
)

RUN_LOG_SCHEMA = _schema(
    ("event_name", S), ("start_execution_time", TS), ("end_execution_time", TS),
    ("status", S), ("message", S),
)
